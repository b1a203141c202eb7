-- The readings after every climate text has been applied in turn, spread over the days.
WITH runs AS (
    SELECT file_id, string_split(body, chr(10)) AS lines FROM landed_files WHERE kind = 'climate_text'
    UNION ALL
    SELECT 0, NULL WHERE NOT EXISTS (FROM landed_files WHERE kind = 'climate_text')
), fetched AS (
    SELECT file_id, place, f[1] AS season, f[2]::INT AS yr,
           TRY_CAST(f[3] AS DOUBLE) AS total, TRY_CAST(f[4] AS DOUBLE) AS anomaly
    FROM (
        SELECT file_id, generate_subscripts(lines, 1) AS place, regexp_extract_all(unnest(lines), '\S+') AS f FROM runs
    )
    WHERE place > 1 AND len(f) = 4 AND regexp_full_match(f[2], '\d{4}')
), loaded AS (
    FROM fetched
    UNION ALL
    SELECT file_id, line_id, season, yr, total, anomaly
    FROM (SELECT *, unnest((SELECT list(file_id) FROM runs ANTI JOIN fetched USING (file_id))) AS file_id
          FROM climate_index)
), readings AS (
    SELECT make_date(yr, month_no, 15) AS dated, yr || '_' || season AS year_season,
           if(isfinite(total), total, NULL) AS total, if(isfinite(anomaly), anomaly, NULL) AS anomaly
    FROM (
        SELECT *,
               list_position(string_split('DJF JFM FMA MAM AMJ MJJ JJA JAS ASO SON OND NDJ', ' '), season) AS month_no
        FROM loaded
    )
    WHERE month_no > 0 AND yr BETWEEN 1000 AND 9999
    QUALIFY row_number() OVER (PARTITION BY yr, season ORDER BY file_id DESC, place DESC) = 1
), days AS (
    SELECT unnest(generate_series(min(dated), max(dated), INTERVAL 1 DAY))::DATE AS climate_date FROM readings
)
SELECT climate_date, year_season, total, anomaly
FROM days ASOF JOIN readings ON climate_date >= dated
