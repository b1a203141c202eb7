-- Every forecast against the nearest bar within two days of its target.
-- needs: forecasts_with_spot
SELECT f.market_id, forecast_date, horizon_days, target_date, predicted_price,
       CASE WHEN bar_date IS NULL THEN 'pending' WHEN bar_date = target_date THEN 'confirmed' ELSE 'proxy' END
           AS status,
       bar_date AS actual_date, avg_price AS actual_price,
       avg_price - predicted_price AS error,
       abs(avg_price - predicted_price) / nullif(avg_price, 0) * 100 AS error_pct,
       spot AS base_price,
       (spot - predicted_price > 1e-6) = (spot - avg_price > 1e-6) AS direction_correct
FROM forecasts_with_spot f
LEFT JOIN daily_bars b ON b.market_id = f.market_id AND bar_date BETWEEN target_date - 2 AND target_date + 2
QUALIFY row_number() OVER (
    PARTITION BY f.market_id, forecast_date, horizon_days ORDER BY abs(bar_date - target_date), bar_date) = 1
