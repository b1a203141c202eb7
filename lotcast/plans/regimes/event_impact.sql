-- The mean monthly price before and after each named event.
-- needs: month_prices
SELECT period_id, market_id, label_text,
       avg(avg_price) FILTER (period_end BETWEEN before_start AND before_end) AS price_before,
       avg(avg_price) FILTER (period_end BETWEEN after_start AND after_end) AS price_after,
       (price_after / nullif(price_before, 0) - 1) * 100 AS change_pct
FROM market_periods LEFT JOIN month_prices USING (market_id)
WHERE kind = 'event'
GROUP BY period_id, market_id, label_text
