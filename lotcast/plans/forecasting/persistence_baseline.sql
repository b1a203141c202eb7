-- The errors of forecasting no change.
-- needs: forward_targets
SELECT market_id, horizon_days, count(*) AS n,
       avg(abs(price_change)) AS mae,
       sqrt(avg(price_change ^ 2)) AS rmse,
       avg(abs(price_change) / greatest(abs(future_price), 1)) AS mape,
       1 - sum(price_change ^ 2) / greatest(sum((future_price - mean) ^ 2), 1e-10) AS r2
FROM (
    SELECT *, avg(future_price) OVER (PARTITION BY market_id, horizon_days) AS mean
    FROM forward_targets
    WHERE log_return IS NOT NULL
)
GROUP BY market_id, horizon_days
