-- Each day's price, corrected for the standing premiums of its houses.
-- needs: auctioneer_premium
WITH corrected AS (
    SELECT market_id, auction_date AS bar_date, sold_kg, 1 + premium_pct / 100 AS divisor,
           if(divisor > 0, avg_price / divisor, avg_price) AS price
    FROM current_reports LEFT JOIN auctioneer_premium USING (market_id, auctioneer)
)
SELECT market_id, bar_date, avg_price,
       if(sum(c.sold_kg) > 0, sum(price * c.sold_kg) / sum(c.sold_kg), avg(price)) AS adjusted_price,
       count(*) FILTER (divisor > 0) AS n_adjusted
FROM corrected c JOIN daily_bars USING (market_id, bar_date)
GROUP BY ALL
