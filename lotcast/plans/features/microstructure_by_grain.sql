-- The microstructure features at every grain.
-- needs: panel_rows
WITH carried AS (
    SELECT * REPLACE (
        last_value(unsold_pct IGNORE NULLS) OVER w AS unsold_pct,
        last_value(avg_lot_kg IGNORE NULLS) OVER w AS avg_lot_kg)
    FROM panel_rows
    WINDOW w AS (PARTITION BY market_id, grain ORDER BY row_date)
)
SELECT market_id, grain, row_date,
       lag(price_disp_cv) OVER w AS disp_cv_1,
       if(count(price_disp_cv) OVER w14 >= 7, avg(price_disp_cv) OVER w14, NULL) AS disp_cv_ma14,
       lag(price_range_pct) OVER w AS range_pct_1,
       lag(unsold_pct) OVER w AS unsold_1,
       if(count(unsold_pct) OVER w14 >= 7, avg(unsold_pct) OVER w14, NULL) AS unsold_ma14,
       if(count(n_auctions) OVER w14 >= 7, avg(n_auctions) OVER w14, NULL) AS n_auctions_ma14,
       if(count(avg_lot_kg) OVER w60 >= 30, lag(avg_lot_kg) OVER w / greatest(avg(avg_lot_kg) OVER w60, 1), NULL)
           AS lot_size_rel
FROM carried
WINDOW w AS (PARTITION BY market_id, grain ORDER BY row_date),
       w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w60 AS (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
