-- The rows of the daily panel and of the closing panels together.
-- needs: daily_panel, closing_panels
SELECT 'day' AS grain, * RENAME (bar_date AS row_date) FROM daily_panel
UNION ALL BY NAME
SELECT * RENAME (period_end AS row_date) FROM closing_panels
