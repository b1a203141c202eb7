-- What each weather region and quote symbol has to fetch in a run on 2026-06-18.
WITH regions AS (
    SELECT home_region_id AS region_id FROM markets
    UNION SELECT rival_region_id FROM markets
    UNION SELECT region_id FROM weather_days
), ranges AS (
    SELECT 'weather' AS feed, region_id,
           coalesce(max(obs_date) + 1, DATE '2014-01-01') AS start_date, DATE '2026-06-17' AS end_date
    FROM regions LEFT JOIN weather_days USING (region_id)
    WHERE region_id IS NOT NULL
    GROUP BY region_id
    UNION ALL
    SELECT symbol, NULL, coalesce(max(quote_date) FILTER (isfinite(close_px)) + 1, DATE '2014-11-01'), DATE '2026-06-18'
    FROM (VALUES ('fx'), ('oil'), ('gold'), ('equity')) followed(symbol) LEFT JOIN quote_days USING (symbol)
    GROUP BY symbol
)
FROM ranges WHERE start_date <= end_date
