-- The least-squares line from a year's price to the change in planted area two years later.
-- needs: month_prices, latest_farm_years
WITH years AS (
    SELECT market_id, yr, x, last_value(home_area_ha IGNORE NULLS) OVER (PARTITION BY market_id ORDER BY yr) AS area
    FROM (SELECT market_id, year(period_end) AS yr, avg(avg_price) AS x FROM month_prices GROUP BY ALL)
    JOIN latest_farm_years USING (market_id, yr)
), pairs AS (
    SELECT market_id, x, (lead(area, 2) OVER w / nullif(lead(area, 1) OVER w, 0) - 1) * 100 AS y
    FROM years
    WINDOW w AS (PARTITION BY market_id ORDER BY yr)
)
SELECT market_id, count(*) AS n,
       if(min(x) < max(x), regr_slope(y, x), NULL) AS slope,
       avg(y) - slope * avg(x) AS intercept,
       if(min(x) < max(x) AND min(y) < max(y), corr(y, x), NULL) AS r
FROM pairs
WHERE y IS NOT NULL
GROUP BY market_id
