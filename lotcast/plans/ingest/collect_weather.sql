-- The weather history overlaid with the landed responses.
-- needs: weather_history, weather_response_days
SELECT * EXCLUDE (file_id, place)
FROM (FROM weather_history UNION ALL BY NAME FROM weather_response_days)
QUALIFY row_number() OVER (PARTITION BY region_id, obs_date ORDER BY file_id DESC NULLS LAST, place DESC) = 1
