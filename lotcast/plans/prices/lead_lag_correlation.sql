-- Climate against later prices, and planting searches against later volumes.
-- needs: mean_panels, collect_search_interest
WITH months AS (
    FROM mean_panels WHERE grain = 'month'
), series AS (
    SELECT *, row_number() OVER (PARTITION BY market_id, pair ORDER BY period_end) AS i
    FROM (
        SELECT market_id, 'climate_price' AS pair, period_end, climate AS x, avg_price AS y FROM months
        UNION ALL
        SELECT m.market_id, 'planting_supply', period_end, plantation_idx, sold_kg
        FROM months m JOIN collect_search_interest s ON s.market_id = m.market_id AND month_end = period_end
        WHERE plantation_idx IS NOT NULL
    )
), lags AS (
    SELECT DISTINCT market_id, 'climate_price' AS pair, unnest(range(-18, 19))::INT AS lag_rows FROM months
    UNION
    SELECT market_id, 'planting_supply', unnest([0, 12, 24, 36, 48]) FROM months
), found AS (
    SELECT l.*, count(a.x + b.y) AS n, if(isfinite(corr(a.x, b.y)), corr(a.x, b.y), NULL) AS r
    FROM lags l
    LEFT JOIN series a ON a.market_id = l.market_id AND a.pair = l.pair
    LEFT JOIN series b ON b.market_id = l.market_id AND b.pair = l.pair AND b.i = a.i + lag_rows
    GROUP BY ALL
)
SELECT *,
       r IS NOT NULL AND row_number() OVER (study ORDER BY round(r, 6) DESC NULLS LAST, lag_rows) = 1 AS is_highest,
       r IS NOT NULL AND row_number() OVER (study ORDER BY round(r, 6) NULLS LAST, lag_rows) = 1 AS is_lowest
FROM found
WINDOW study AS (PARTITION BY market_id, pair)
