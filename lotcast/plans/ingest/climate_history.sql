-- The latest line of the climate history for each season, dated on the 15th of its middle month.
SELECT make_date(yr, month_no, 15) AS climate_date, if(isfinite(anomaly), anomaly, NULL) AS anomaly
FROM (
    SELECT *, list_position(string_split('DJF JFM FMA MAM AMJ MJJ JJA JAS ASO SON OND NDJ', ' '), season) AS month_no
    FROM climate_index
)
WHERE month_no > 0 AND yr BETWEEN 1000 AND 9999
QUALIFY row_number() OVER (PARTITION BY yr, season ORDER BY line_id DESC) = 1
