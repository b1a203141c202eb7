-- The next year's price change after each phase of the climate.
-- needs: mean_panels
SELECT market_id, CASE WHEN climate > 0.5 THEN 1 WHEN climate < -0.5 THEN -1 ELSE 0 END AS phase,
       count(*) AS n, avg(change) AS mean_return_pct, median(change) AS median_return_pct
FROM (
    SELECT *, (lead(avg_price, 12) OVER w / nullif(avg_price, 0) - 1) * 100 AS change
    FROM mean_panels
    WHERE grain = 'month'
    WINDOW w AS (PARTITION BY market_id ORDER BY period_end)
)
WHERE change IS NOT NULL
GROUP BY ALL
