-- The latest usable version of each house's report for a market and day.
WITH cleaned AS (
    SELECT report_id, market_id, auction_date, auctioneer,
           if(isfinite(lots), lots, NULL) AS lots,
           if(isfinite(arrived_kg), arrived_kg, NULL) AS arrived_kg,
           if(isfinite(sold_kg), sold_kg, NULL) AS sold_kg,
           if(isfinite(max_price), max_price, NULL) AS max_price,
           avg_price
    FROM auction_reports
    WHERE auction_date IS NOT NULL AND isfinite(avg_price)
    QUALIFY row_number() OVER (PARTITION BY market_id, auction_date, auctioneer ORDER BY report_id DESC) = 1
)
SELECT *,
       coalesce(sold_kg > arrived_kg, false) AS oversold,
       if(sold_kg > 1.5 * arrived_kg, 1.5 * arrived_kg, sold_kg) AS capped_sold_kg
FROM cleaned
