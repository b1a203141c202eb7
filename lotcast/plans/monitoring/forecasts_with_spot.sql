-- Every forecast with the market's latest price when it was made.
-- needs: record_forecasts, daily_bars
SELECT f.*, avg_price AS spot
FROM record_forecasts f ASOF LEFT JOIN daily_bars b ON b.market_id = f.market_id AND forecast_date >= bar_date
