-- The archive with uploaded prices merged in, and each day's score.
-- needs: forecast_archive
WITH lines AS (
    SELECT file_id, market_id, string_split(body_lines[1], ',') AS names,
           generate_subscripts(body_lines, 1) AS place, string_split(unnest(body_lines), ',') AS cells
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS body_lines FROM landed_files)
    WHERE kind = 'archive_upload' AND market_id IS NOT NULL
), parsed AS (
    SELECT market_id, [file_id, place] AS turn,
           TRY_CAST(regexp_extract(cells[list_position(names, 'date')], '^\d{4}-\d\d-\d\d$') AS DATE) AS archive_date,
           [TRY_CAST(regexp_extract(cell, '^-?\d+(\.\d+)?$') AS DOUBLE) FOR cell IN cells] AS numbers,
           numbers[list_position(names, 'actual_avg_price_inr_per_kg')] AS actual,
           numbers[list_position(names, 'predicted_avg_price_inr_per_kg')] AS predicted
    FROM lines
), uploads AS (
    SELECT market_id, archive_date, arg_max(actual, turn) AS actual, arg_max(predicted, turn) AS predicted
    FROM parsed
    WHERE archive_date IS NOT NULL AND coalesce(actual, predicted) IS NOT NULL
    GROUP BY ALL
), archived AS (
    FROM forecast_archive QUALIFY row_number() OVER (PARTITION BY market_id, archive_date ORDER BY horizon_days) = 1
), merged AS (
    SELECT market_id, archive_date,
           coalesce(actual, actual_price) AS actual_price, coalesce(predicted, predicted_price) AS predicted_price
    FROM archived FULL JOIN uploads USING (market_id, archive_date)
)
SELECT *,
       if(actual_price = 0, 0 * predicted_price, abs(predicted_price - actual_price) / actual_price) AS pct_error,
       if(pct_error > 1, 0, 100 * (1 - pct_error)) AS score
FROM merged
