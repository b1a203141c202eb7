-- The price and the features that every grain has.
-- needs: technical_by_grain, microstructure_by_grain, seasonal_by_grain, weather_by_grain, macro_by_grain
FROM (SELECT market_id, grain, row_date, avg_price FROM panel_rows)
JOIN technical_by_grain USING (market_id, grain, row_date)
JOIN microstructure_by_grain USING (market_id, grain, row_date)
JOIN seasonal_by_grain USING (market_id, grain, row_date)
JOIN weather_by_grain USING (market_id, grain, row_date)
JOIN macro_by_grain USING (market_id, grain, row_date)
