-- By how much each house beats the market's price of the same day.
-- needs: daily_bars
WITH premiums AS (
    SELECT r.market_id, auctioneer, (r.avg_price / b.avg_price - 1) * 100 AS premium
    FROM current_reports r JOIN daily_bars b ON b.market_id = r.market_id AND bar_date = auction_date
    WHERE n_auctions >= 2 AND b.avg_price > 0 AND auctioneer IS NOT NULL
)
SELECT market_id, auctioneer, count(*) AS n, avg(premium) AS premium_pct, avg((premium > 1e-7)::INT) AS share_above,
       if(stddev_samp(premium) < 1e-9, NULL, premium_pct / (stddev_samp(premium) / sqrt(n))) AS t_stat
FROM premiums
GROUP BY market_id, auctioneer
HAVING n >= 100
