-- Each market's latest forecasts beside its spot price and its latest regime call.
-- needs: daily_bars, record_forecasts, record_regime_calls
WITH spots AS (
    SELECT *, coalesce(lag(avg_price) OVER (PARTITION BY market_id ORDER BY bar_date), avg_price) AS previous
    FROM daily_bars
    QUALIFY bar_date = max(bar_date) OVER (PARTITION BY market_id)
), forecasts AS (
    FROM record_forecasts QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY market_id)
), calls AS (
    FROM record_regime_calls QUALIFY forecast_date = max(forecast_date) OVER (PARTITION BY market_id)
)
SELECT market_id, horizon_days, target_date, predicted_price, lower_bound, upper_bound, forecasts.model_version,
       bar_date AS spot_date, avg_price, max_price, sold_kg AS volume_kg,
       avg_price - previous AS daily_change,
       if(previous = 0, 0, daily_change / previous * 100) AS daily_change_pct,
       calls.forecast_date AS regime_date, bear_probability, regime_label
FROM spots LEFT JOIN forecasts USING (market_id) LEFT JOIN calls USING (market_id)
