-- The prices within each named regime.
-- needs: daily_bars
SELECT period_id, p.market_id, label_text, direction, count(bar_date) AS n_bars,
       arg_min(avg_price, bar_date) AS start_price, arg_max(avg_price, bar_date) AS end_price,
       max(avg_price) AS peak_price, min(avg_price) AS trough_price, avg(avg_price) AS mean_price,
       (end_price - start_price) / nullif(start_price, 0) * 100 AS change_pct
FROM market_periods p
LEFT JOIN daily_bars b ON b.market_id = p.market_id AND bar_date BETWEEN start_date AND end_date
WHERE kind = 'regime'
GROUP BY period_id, p.market_id, label_text, direction
