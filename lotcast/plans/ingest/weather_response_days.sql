-- The daily readings in the weather responses whose arrays are of equal length.
WITH arrays AS (
    SELECT file_id, region_id,
           TRY(json_extract(body, '$.daily.time')::VARCHAR[]) AS days,
           TRY(json_extract(body, '$.daily.precipitation_sum')::DOUBLE[]) AS precipitation,
           TRY(json_extract(body, '$.daily.rain_sum')::DOUBLE[]) AS rain,
           TRY(json_extract(body, '$.daily.temperature_2m_max')::DOUBLE[]) AS warmest,
           TRY(json_extract(body, '$.daily.temperature_2m_min')::DOUBLE[]) AS coolest,
           TRY(json_extract(body, '$.daily.relative_humidity_2m_mean')::DOUBLE[]) AS humidity
    FROM landed_files
    WHERE kind = 'weather_json' AND region_id IS NOT NULL
), places AS (
    SELECT *, generate_subscripts(days, 1) AS i
    FROM arrays
    WHERE list_unique([len(days), len(precipitation), len(rain), len(warmest), len(coolest), len(humidity)]) = 1
)
SELECT file_id, (i - 1)::INT AS place, region_id,
       TRY_CAST(regexp_extract(days[i], '^\d{4}-\d\d-\d\d$') AS DATE) AS obs_date,
       precipitation[i] AS precipitation_mm, rain[i] AS rain_mm,
       warmest[i] AS temp_max_c, coolest[i] AS temp_min_c, humidity[i] AS humidity_pct
FROM places
WHERE obs_date IS NOT NULL
