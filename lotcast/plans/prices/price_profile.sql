-- The mean and quartiles of price by month, weekday and festival flag.
-- needs: daily_bars, collect_festivals
WITH flagged AS (
    SELECT market_id, avg_price, month(bar_date) AS month, isodow(bar_date) - 1 AS weekday, f.* EXCLUDE (cal_date)
    FROM daily_bars LEFT JOIN collect_festivals f ON cal_date = bar_date
)
SELECT market_id, dimension, setting::INT AS level, count(*) AS n, avg(avg_price) AS mean_price,
       quantile_cont(avg_price, 0.25) AS q1, median(avg_price) AS median_price, quantile_cont(avg_price, 0.75) AS q3
FROM flagged UNPIVOT (setting FOR dimension IN (COLUMNS(* EXCLUDE (market_id, avg_price))))
GROUP BY ALL
