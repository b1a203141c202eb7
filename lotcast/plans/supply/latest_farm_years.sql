-- The latest farm statistics of each market and year.
SELECT market_id, yr, if(isfinite(COLUMNS('_mt|_ha|_wage')), COLUMNS('_mt|_ha|_wage'), NULL)
FROM farm_years
QUALIFY row_number() OVER (PARTITION BY market_id, yr ORDER BY line_id DESC) = 1
