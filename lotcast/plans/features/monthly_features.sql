-- Every month's price and all 62 monthly features.
-- needs: technical_by_grain, seasonal_by_grain, weather_by_grain, supply_features, cycle_features
WITH own AS (
    FROM (SELECT market_id, grain, row_date, avg_price FROM panel_rows WHERE grain = 'month')
    JOIN technical_by_grain USING (market_id, grain, row_date)
    JOIN (SELECT market_id, grain, row_date, month_sin, month_cos, is_lean, is_strong FROM seasonal_by_grain)
        USING (market_id, grain, row_date)
    JOIN weather_by_grain USING (market_id, grain, row_date)
)
SELECT * EXCLUDE (grain)
FROM (SELECT * RENAME (row_date AS period_end) FROM own)
JOIN supply_features USING (market_id, grain, period_end)
JOIN cycle_features USING (market_id, period_end)
