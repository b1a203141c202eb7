-- Each market's newest 90 bars.
-- needs: daily_bars
SELECT market_id, bar_date, row_number() OVER (PARTITION BY market_id ORDER BY bar_date)::INT AS position,
       avg_price, max_price, sold_kg
FROM (FROM daily_bars QUALIFY row_number() OVER (PARTITION BY market_id ORDER BY bar_date DESC) <= 90)
