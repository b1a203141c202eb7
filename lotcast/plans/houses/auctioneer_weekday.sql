-- Each house's main weekday.
-- needs: current_reports
SELECT market_id, auctioneer, sum(count(*)) OVER house::BIGINT AS n_auctions,
       isodow(auction_date)::INT - 1 AS main_weekday, count(*) AS n_on_weekday
FROM current_reports
WHERE auctioneer IS NOT NULL
GROUP BY market_id, auctioneer, main_weekday
WINDOW house AS (PARTITION BY market_id, auctioneer)
QUALIFY row_number() OVER (house ORDER BY n_on_weekday DESC, main_weekday) = 1
