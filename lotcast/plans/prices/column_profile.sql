-- Counts, moments, extremes and quartiles of every column of each market's daily panel.
-- needs: daily_panel
SELECT market_id, column_name, count(x) AS n, count(*) - count(x) AS n_null,
       avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
       quantile_cont(x, 0.25) AS q1, median(x) AS median_value, quantile_cont(x, 0.75) AS q3, max(x) AS max_value
FROM daily_panel UNPIVOT INCLUDE NULLS (x FOR column_name IN (COLUMNS(* EXCLUDE (market_id, bar_date))))
GROUP BY ALL
