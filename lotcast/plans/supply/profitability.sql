-- Each year's price against the cost of growing at that year's wage.
-- needs: month_prices, daily_panel, latest_farm_years
SELECT market_id, yr, avg_price, day_wage * 1.7 * 200 / 0.62 / 350 AS cost_per_kg,
       cost_per_kg / nullif(fx, 0) AS cost_per_kg_usd, avg_price / cost_per_kg AS price_to_cost,
       (price_to_cost - 1) * 100 AS margin_pct,
       CASE WHEN price_to_cost > 2 THEN 'HIGH' WHEN price_to_cost > 1.3 THEN 'MODERATE' ELSE 'LOW' END AS band
FROM latest_farm_years
JOIN (SELECT market_id, year(period_end) AS yr, avg(avg_price) AS avg_price FROM month_prices GROUP BY ALL)
    USING (market_id, yr)
JOIN (SELECT market_id, year(bar_date) AS yr, arg_max(fx, bar_date) AS fx FROM daily_panel GROUP BY ALL)
    USING (market_id, yr)
WHERE day_wage > 0
