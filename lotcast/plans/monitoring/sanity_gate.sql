-- Whether each run's shortest horizon lies within 10% of the spot price.
-- needs: forecasts_with_spot
SELECT market_id, forecast_date, horizon_days, predicted_price, spot,
       abs(predicted_price / nullif(spot, 0) - 1) AS deviation,
       CASE WHEN spot IS NULL THEN true WHEN spot = 0 THEN false ELSE deviation <= 0.1 + 1e-9 END AS passed
FROM forecasts_with_spot
QUALIFY horizon_days = min(horizon_days) OVER (PARTITION BY market_id, forecast_date)
