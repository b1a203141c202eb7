-- The latest line of the weather history for each region and day.
SELECT region_id, obs_date,
       if(isfinite(precipitation_mm), precipitation_mm, NULL) AS precipitation_mm,
       if(isfinite(rain_mm), rain_mm, NULL) AS rain_mm,
       if(isfinite(temp_max_c), temp_max_c, NULL) AS temp_max_c,
       if(isfinite(temp_min_c), temp_min_c, NULL) AS temp_min_c,
       if(isfinite(humidity_pct), humidity_pct, NULL) AS humidity_pct
FROM weather_days
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY region_id, obs_date ORDER BY line_id DESC) = 1
