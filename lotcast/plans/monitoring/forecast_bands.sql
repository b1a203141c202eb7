-- Each market's latest forecasts, with bands from their horizons' past errors.
-- needs: forecast_scorecard
SELECT market_id, horizon_days, forecast_date, target_date, predicted_price, spot,
       (predicted_price / nullif(spot, 0) - 1) * 100 AS change_pct,
       mae, mape, direction_accuracy,
       predicted_price - mae AS inner_low, predicted_price + mae AS inner_high,
       predicted_price * (1 - mape) AS outer_low, predicted_price * (1 + mape) AS outer_high
FROM forecasts_with_spot LEFT JOIN forecast_scorecard USING (market_id, horizon_days)
QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY market_id)
