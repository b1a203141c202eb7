-- The houses that are active, enter and leave in each year.
-- needs: current_reports
WITH active AS (
    SELECT *, min(yr) OVER house AS entered, max(yr) OVER house AS exited,
           max(yr) OVER (PARTITION BY market_id) AS newest
    FROM (SELECT DISTINCT market_id, auctioneer, year(auction_date)::INT AS yr FROM current_reports)
    WHERE auctioneer IS NOT NULL
    WINDOW house AS (PARTITION BY market_id, auctioneer)
)
SELECT market_id, yr, count(*) AS n_active, count(*) FILTER (yr = entered) AS n_entered,
       count(*) FILTER (yr = exited AND yr < newest) AS n_exited
FROM active
GROUP BY ALL
