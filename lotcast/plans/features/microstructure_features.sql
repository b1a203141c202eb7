-- Every bar's microstructure features.
-- needs: microstructure_by_grain
SELECT * EXCLUDE (grain) RENAME (row_date AS bar_date) FROM microstructure_by_grain WHERE grain = 'day'
