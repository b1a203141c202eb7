-- Each producer's yearly share of output, its yield and its long-run growth.
-- needs: latest_farm_years
WITH producers AS (
    SELECT market_id, yr, unnest(['home', 'rival', 'other']) AS producer,
           unnest([home_production_mt, rival_production_mt, other_production_mt]) AS production_mt,
           unnest([home_area_ha, rival_area_ha, other_area_ha]) AS area_ha,
           home_production_mt + rival_production_mt + other_production_mt AS world
    FROM latest_farm_years
), spans AS (
    SELECT market_id, producer, max(yr) - min(yr) AS years,
           arg_min(production_mt, yr) AS earliest, arg_max(production_mt, yr) AS latest
    FROM producers
    WHERE production_mt IS NOT NULL
    GROUP BY ALL
    HAVING years > 0 AND earliest > 0 AND latest > 0
)
SELECT market_id, yr, producer, production_mt, area_ha,
       if(world <= 0, 0, production_mt / world * 100) AS share_pct,
       production_mt * 1000 / nullif(area_ha, 0) AS yield_kg_ha,
       (latest / earliest - 1) * 100 AS growth_pct,
       (pow(latest / earliest, 1 / years) - 1) * 100 AS annual_growth_pct
FROM producers LEFT JOIN spans USING (market_id, producer)
