-- Every bar's features of the four quotes.
-- needs: macro_by_grain
SELECT * EXCLUDE (grain) RENAME (row_date AS bar_date) FROM macro_by_grain WHERE grain = 'day'
