-- Each market's whole history, last 730 days and last 30, as days, weeks and months closed.
-- needs: daily_bars
WITH aged AS (
    SELECT *, max(bar_date) OVER (PARTITION BY market_id) - bar_date AS age FROM daily_bars
), spanned AS (
    SELECT 'all' AS span, * FROM aged
    UNION ALL SELECT '730d', * FROM aged WHERE age <= 730
    UNION ALL SELECT '30d', * FROM aged WHERE age <= 30
), dated AS (
    SELECT 'day' AS grain, bar_date AS period_end, * FROM spanned
    UNION ALL SELECT 'week', bar_date + ((12 - isodow(bar_date)) % 7)::INT, * FROM spanned
    UNION ALL SELECT 'month', last_day(bar_date), * FROM spanned
)
SELECT market_id, span, grain, period_end, count(*) AS n_bars,
       arg_max(avg_price, bar_date) AS avg_price, arg_max(max_price, bar_date) AS max_price, sum(sold_kg) AS sold_kg
FROM dated
GROUP BY market_id, span, grain, period_end
