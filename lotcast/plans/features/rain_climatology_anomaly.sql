-- Each week's rain against the usual rain of that week of the year.
-- needs: mean_panels
SELECT *, lag(rain_mm - usual_rain_mm) OVER (PARTITION BY market_id ORDER BY period_end) AS rain_anomaly
FROM (
    SELECT market_id, period_end, week(period_end)::INT AS iso_week, rain_mm,
           avg(rain_mm) OVER (PARTITION BY market_id, iso_week) AS usual_rain_mm
    FROM mean_panels
    WHERE grain = 'week'
)
