-- The bars of the typed reports overlaid with history tables, and those with ticker pages.
-- needs: current_reports, history_table_rows, ticker_records
WITH offered AS (
    SELECT *, 0 AS priority FROM current_reports
    UNION ALL BY NAME SELECT *, 1 AS priority FROM history_table_rows
    UNION ALL BY NAME SELECT *, 2 AS priority FROM ticker_records
), kept AS (
    SELECT * FROM offered
    QUALIFY row_number() OVER (
        PARTITION BY market_id, auction_date, auctioneer
        ORDER BY priority DESC, file_id DESC, row_no DESC, record_no DESC) = 1
), days AS (
    SELECT market_id, auction_date AS bar_date,
           coalesce(sum(lots), 0) AS lots,
           coalesce(sum(arrived_kg), 0) AS arrived_kg,
           coalesce(sum(sold_kg), 0) AS sold_kg,
           max(max_price) AS max_price,
           if(sum(sold_kg) > 0, sum(avg_price * sold_kg) / sum(sold_kg), avg(avg_price)) AS avg_price,
           count(*) AS n_auctions,
           stddev_pop(avg_price) AS deviation,
           max(avg_price) - min(avg_price) AS spread
    FROM kept
    GROUP BY market_id, auction_date
)
SELECT * EXCLUDE (deviation, spread),
       if(avg_price > 0, deviation / avg_price, 0) AS price_disp_cv,
       if(avg_price > 0, spread / avg_price, 0) AS price_range_pct,
       if(arrived_kg > 0, 1 - sold_kg / arrived_kg, NULL) AS unsold_pct,
       if(lots > 0, arrived_kg / lots, NULL) AS avg_lot_kg
FROM days
