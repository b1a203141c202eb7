-- Each daily panel row twice: with its Saturday-to-Friday week and with its month.
-- needs: daily_panel
SELECT *, 'week' AS grain, bar_date + ((12 - isodow(bar_date)) % 7)::INT AS period_end FROM daily_panel
UNION ALL
SELECT *, 'month', last_day(bar_date) FROM daily_panel
