-- The last close that each quote CSV or chart response gives for a date.
WITH csv_lines AS (
    SELECT file_id, symbol, generate_subscripts(lines, 1) AS place, string_split(unnest(lines), ',') AS f
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM landed_files WHERE kind = 'quote_csv')
), charts AS (
    SELECT file_id, symbol,
           TRY(json_extract(body, '$.chart.result[0].timestamp')::DOUBLE[]) AS seconds,
           TRY(json_extract(body, '$.chart.result[0].indicators.quote[0].close')::DOUBLE[]) AS closes
    FROM landed_files
    WHERE kind = 'chart_json'
), found AS (
    SELECT file_id, symbol, place,
           TRY_CAST(regexp_extract(f[1], '^\d{4}-\d\d-\d\d$') AS DATE) AS quote_date,
           TRY_CAST(regexp_extract(f[2], '^-?\d+(\.\d+)?$') AS DOUBLE) AS close_px
    FROM csv_lines
    UNION ALL
    SELECT file_id, symbol, generate_subscripts(seconds, 1),
           DATE '1970-01-01' + floor(unnest(seconds) / 86400)::INT, unnest(closes)
    FROM charts
    WHERE len(seconds) = len(closes)
)
SELECT file_id, quote_date, symbol, arg_max(close_px, place) AS close_px
FROM found
WHERE symbol IS NOT NULL AND quote_date IS NOT NULL AND isfinite(close_px)
GROUP BY ALL
