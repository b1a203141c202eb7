-- The headline figures of each market's insights.
-- needs: seasonality, planting_returns, period_summary, driver_snapshot, cost_schedule
WITH extents AS (
    SELECT market_id, min(bar_date) AS first_date, max(bar_date) AS last_date, count(*) AS trading_days,
           max(avg_price) AS all_time_high, min(avg_price) AS all_time_low
    FROM daily_bars GROUP BY market_id
), months AS (
    SELECT market_id, list(month_name ORDER BY month_rank) AS names FROM seasonality GROUP BY market_id
), plantings AS (
    SELECT market_id, list(planting_year ORDER BY year_rank) AS years FROM planting_returns GROUP BY market_id
)
SELECT e.*,
       array_to_string(names[1:3], ',') AS best_months, array_to_string(names[10:12], ',') AS worst_months,
       coalesce(array_to_string(years[1:3], ','), '') AS best_years,
       if(len(years) >= 3, array_to_string(years[-3:], ','), '') AS worst_years,
       (SELECT count(*) FROM period_summary p WHERE p.market_id = e.market_id) AS n_regimes,
       climate_phase, rain_90_mm,
       (SELECT max(price_to_cost) FROM cost_schedule c WHERE c.market_id = e.market_id) AS price_to_cost
FROM extents e
JOIN months USING (market_id)
LEFT JOIN plantings USING (market_id)
LEFT JOIN driver_snapshot USING (market_id)
