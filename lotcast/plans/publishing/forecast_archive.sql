-- Every bar with its 7-day forecast, and every forecast whose target date has no bar.
-- needs: daily_bars, record_forecasts
SELECT b.market_id, bar_date AS archive_date, avg_price AS actual_price,
       predicted_price, forecast_date AS model_run_date, horizon_days, model_version
FROM daily_bars b
LEFT JOIN record_forecasts f ON f.market_id = b.market_id AND target_date = bar_date AND horizon_days = 7
UNION ALL
SELECT market_id, target_date, NULL, predicted_price, forecast_date, horizon_days, model_version
FROM record_forecasts f ANTI JOIN daily_bars b ON f.market_id = b.market_id AND target_date = bar_date
