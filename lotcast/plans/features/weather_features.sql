-- Every bar's weather and climate features.
-- needs: weather_by_grain
SELECT * EXCLUDE (grain) RENAME (row_date AS bar_date) FROM weather_by_grain WHERE grain = 'day'
