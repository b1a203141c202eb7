-- The features of the four quotes at every grain.
-- needs: panel_rows
SELECT market_id, grain, row_date,
       lag(fx) OVER w AS fx_lvl,
       (fx_lvl / nullif(lag(fx, 29) OVER w, 0) - 1) * 100 AS fx_pct_28,
       (fx_lvl / nullif(lag(fx, 91) OVER w, 0) - 1) * 100 AS fx_pct_90,
       (lag(oil) OVER w / nullif(lag(oil, 29) OVER w, 0) - 1) * 100 AS oil_pct_28,
       (lag(gold) OVER w / nullif(lag(gold, 29) OVER w, 0) - 1) * 100 AS gold_pct_28,
       (lag(equity) OVER w / nullif(lag(equity, 29) OVER w, 0) - 1) * 100 AS equity_pct_28
FROM panel_rows
WINDOW w AS (PARTITION BY market_id, grain ORDER BY row_date)
