-- The monthly prices from 18 months before each event to 24 after, rebased to 100.
-- needs: month_prices
SELECT period_id, period_end, market_id, round((period_end - start_date) / 30.44)::INT AS month_offset, avg_price,
       avg_price / nullif(first_value(avg_price) OVER (PARTITION BY period_id ORDER BY period_end), 0) * 100
           AS price_index
FROM market_periods JOIN month_prices USING (market_id)
WHERE kind = 'event' AND period_end BETWEEN start_date - INTERVAL 18 MONTH AND start_date + INTERVAL 24 MONTH
