-- Each market's accuracy by horizon, over at most 30 of its newest 200 validations.
-- needs: validate_forecasts
WITH kept AS (
    FROM validate_forecasts
    QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY target_date DESC, horizon_days) <= 200
), taken AS (
    SELECT *, count(*) OVER (PARTITION BY market_id) AS total_predictions
    FROM kept
    QUALIFY row_number() OVER (PARTITION BY market_id, horizon_days ORDER BY target_date DESC) <= 30
)
SELECT market_id, horizon_days, total_predictions, count(*) AS n,
       avg(pct_error) AS mape, avg(abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse,
       avg((pct_error <= 0.05 + 1e-9)::INT) AS hit_5pct
FROM taken
GROUP BY ALL
