-- Each market's mean price and volume sold per calendar month.
-- needs: daily_bars
SELECT market_id, last_day(bar_date) AS period_end, avg(avg_price) AS avg_price, sum(sold_kg) AS sold_kg
FROM daily_bars
GROUP BY ALL
