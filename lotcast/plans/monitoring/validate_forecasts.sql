-- Every forecast that has a bar on its target date, with its errors.
-- needs: record_forecasts, daily_bars
SELECT f.market_id, target_date, horizon_days, forecast_date, predicted_price, avg_price AS actual_price,
       abs(predicted_price - avg_price) AS abs_error,
       if(avg_price = 0, 0, abs_error / avg_price) AS pct_error
FROM record_forecasts f JOIN daily_bars b ON b.market_id = f.market_id AND bar_date = target_date
