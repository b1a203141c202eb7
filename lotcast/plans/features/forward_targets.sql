-- The targets of every horizon.
-- needs: panel_rows
WITH horizons(horizon_days, grain, rows_ahead) AS (
    VALUES (1, 'day', 1), (2, 'day', 2), (3, 'day', 3), (4, 'day', 4), (5, 'day', 5), (6, 'day', 6), (7, 'day', 7),
           (14, 'day', 14), (28, 'week', 4), (90, 'month', 3), (180, 'month', 6)
), futures AS (
    SELECT market_id, horizon_days, row_date, avg_price AS anchor,
           lead(avg_price, rows_ahead) OVER (PARTITION BY market_id, horizon_days ORDER BY row_date) AS future_price
    FROM panel_rows JOIN horizons USING (grain)
)
SELECT *,
       future_price - anchor AS price_change,
       price_change / nullif(anchor, 0) * 100 AS pct_change,
       if(anchor > 0 AND future_price > 0, ln(future_price / anchor), NULL) AS log_return,
       if(horizon_days = 180 AND log_return IS NOT NULL, (pct_change < -10)::INT, NULL) AS bear,
       if(horizon_days = 180 AND log_return IS NOT NULL, (pct_change < -20)::INT, NULL) AS crash
FROM futures
