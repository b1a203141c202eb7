-- Each market's current climate phase, rival exports, recent rain and exchange rate.
-- needs: weather_history, finance_history, climate_history, collect_trade_flows
WITH exports AS (
    SELECT market_id, list(coalesce(qty_kg, 0) ORDER BY month_end DESC) AS kg
    FROM collect_trade_flows WHERE flow_kind = 'export' GROUP BY market_id
), rain AS (
    SELECT region_id AS home_region_id, list_sum(list(coalesce(rain_mm, 0) ORDER BY obs_date DESC)[1:90]) AS rain_90_mm
    FROM weather_history GROUP BY region_id
), shared AS (
    SELECT *,
           (SELECT anomaly FROM climate_history ORDER BY climate_date DESC LIMIT 1) AS climate,
           (SELECT list(fx ORDER BY quote_date DESC)[1:30] FROM finance_history) AS rates
    FROM markets
)
SELECT market_id, climate, CASE WHEN climate > 0.5 THEN 1 WHEN climate < -0.5 THEN -1 ELSE 0 END AS climate_phase,
       if(len(kg) >= 12, list_sum(kg[1:12]) / 1000, NULL) AS export_12_mt,
       if(len(kg) >= 24 AND list_sum(kg[13:24]) > 0, (list_sum(kg[1:12]) / list_sum(kg[13:24]) - 1) * 100, NULL)
           AS export_change_pct,
       rain_90_mm, rates[1] AS fx, if(rates[-1] = 0, 0, (rates[1] / rates[-1] - 1) * 100) AS fx_change_pct
FROM shared LEFT JOIN exports USING (market_id) LEFT JOIN rain USING (home_region_id)
