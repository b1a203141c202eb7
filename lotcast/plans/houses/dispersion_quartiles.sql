-- The move of the next 14 trading days, by quartile of recent dispersion.
-- needs: microstructure_features, forward_targets
WITH ranked AS (
    SELECT f.market_id, disp_cv_ma14, pct_change,
           ntile(4) OVER (PARTITION BY f.market_id ORDER BY round(disp_cv_ma14, 9), bar_date)::INT AS quartile
    FROM microstructure_features f
    JOIN forward_targets t ON t.market_id = f.market_id AND row_date = bar_date AND horizon_days = 14
    WHERE disp_cv_ma14 IS NOT NULL AND pct_change IS NOT NULL
)
SELECT market_id, quartile, count(*) AS n, avg(disp_cv_ma14) AS mean_dispersion,
       avg(pct_change) AS mean_return_pct, avg(abs(pct_change)) AS mean_abs_move_pct
FROM ranked
GROUP BY ALL
