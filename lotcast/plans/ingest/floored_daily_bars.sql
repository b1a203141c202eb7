-- Bars in which every auction weighs at least a kilogram.
-- needs: current_reports
SELECT market_id, auction_date AS bar_date,
       coalesce(sum(lots), 0) AS lots,
       coalesce(sum(arrived_kg), 0) AS arrived_kg,
       sum(r.sold_kg) AS sold_kg,
       max(max_price) AS max_price,
       sum(r.avg_price * greatest(r.sold_kg, 1)) / sum(greatest(r.sold_kg, 1)) AS avg_price,
       avg(r.avg_price) AS simple_price,
       count(DISTINCT auctioneer) AS n_auctioneers
FROM current_reports r
GROUP BY market_id, auction_date
HAVING count(r.sold_kg) = count(*) AND sum(r.avg_price * greatest(r.sold_kg, 1)) > 0
