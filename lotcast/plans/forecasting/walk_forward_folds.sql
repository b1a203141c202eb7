-- The purged, expanding folds of every market and horizon.
-- needs: forward_targets
WITH series AS (
    SELECT market_id, horizon_days, list(row_date ORDER BY row_date) AS dates,
           CASE WHEN horizon_days <= 14 THEN 500 WHEN horizon_days = 28 THEN 104 ELSE 48 END AS first_test,
           CASE WHEN horizon_days <= 14 THEN 120 WHEN horizon_days = 28 THEN 13 ELSE 6 END AS size,
           CASE horizon_days WHEN 28 THEN 4 WHEN 90 THEN 3 WHEN 180 THEN 6 ELSE horizon_days END AS purge
    FROM forward_targets
    WHERE log_return IS NOT NULL
    GROUP BY market_id, horizon_days
)
SELECT market_id, horizon_days, ((i - first_test) // size + 1)::INT AS fold,
       i - purge AS train_rows, size::BIGINT AS test_rows,
       dates[i - purge] AS train_end, dates[i + 1] AS test_start, dates[i + size] AS test_end
FROM (SELECT *, unnest(generate_series(first_test, len(dates) - size, size)) AS i FROM series)
