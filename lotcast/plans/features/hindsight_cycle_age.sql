-- The troughs of the centred 30-month mean, and every month's age in its cycle.
-- needs: closing_panels
WITH smoothed AS (
    SELECT market_id, period_end, if(count(*) OVER centred = 30, avg(avg_price) OVER centred, NULL) AS smooth_price
    FROM closing_panels
    WHERE grain = 'month'
    WINDOW centred AS (PARTITION BY market_id ORDER BY period_end ROWS BETWEEN 15 PRECEDING AND 14 FOLLOWING)
), marked AS (
    SELECT *, coalesce(smooth_price <= min(smooth_price) OVER near, false) AS is_trough
    FROM smoothed
    WINDOW near AS (PARTITION BY market_id ORDER BY period_end ROWS BETWEEN 6 PRECEDING AND 6 FOLLOWING)
)
SELECT *,
       (period_end - max(period_end) FILTER (is_trough) OVER so_far) / 30.44 AS months_since_trough,
       months_since_trough / 48 AS cycle_age_norm
FROM marked
WINDOW so_far AS (PARTITION BY market_id ORDER BY period_end)
