-- All-time errors, directional accuracy and band coverage by market and horizon.
-- needs: validate_forecasts, forecasts_with_spot
WITH judged AS (
    SELECT v.*,
           if(abs(v.predicted_price - spot) <= 1e-6, 0, sign(v.predicted_price - spot))
               = if(abs(actual_price - spot) <= 1e-6, 0, sign(actual_price - spot)) AS same_side,
           if(lower_bound + upper_bound IS NULL, NULL, actual_price BETWEEN lower_bound - 1e-6 AND upper_bound + 1e-6)
               AS covered
    FROM validate_forecasts v JOIN forecasts_with_spot USING (market_id, forecast_date, horizon_days)
)
SELECT market_id, horizon_days, count(*) AS n,
       avg(abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse, avg(pct_error) AS mape,
       avg(same_side::INT) AS direction_accuracy, count(covered) AS n_banded, avg(covered::INT) AS coverage
FROM judged
GROUP BY market_id, horizon_days
