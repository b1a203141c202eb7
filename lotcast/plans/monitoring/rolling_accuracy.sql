-- The errors and hit rate of the 30 days that end at each validation.
-- needs: validate_forecasts
SELECT v.market_id, v.horizon_days, v.target_date, count(*) AS n,
       avg(r.pct_error) AS mape, avg(r.abs_error) AS mae, sqrt(avg(r.abs_error ^ 2)) AS rmse,
       avg((r.pct_error <= 0.05 + 1e-9)::INT) AS hit_5pct
FROM validate_forecasts v
JOIN validate_forecasts r ON r.market_id = v.market_id AND r.horizon_days = v.horizon_days
    AND r.target_date BETWEEN v.target_date - 29 AND v.target_date
GROUP BY ALL
