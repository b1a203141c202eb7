-- Planting years, ranked by the prices three to seven years later.
-- needs: daily_bars
WITH years AS (
    SELECT market_id, year(bar_date)::INT AS yr, avg(avg_price) AS price
    FROM daily_bars GROUP BY ALL HAVING count(*) >= 30
), harvests AS (
    SELECT planted.market_id, planted.yr AS planting_year, avg(harvested.price) AS harvest_price
    FROM years planted
    JOIN years harvested ON harvested.market_id = planted.market_id AND harvested.yr - planted.yr BETWEEN 3 AND 7
    GROUP BY ALL
    HAVING count(*) >= 2
)
SELECT market_id, planting_year, (planting_year + 3) || '-' || (planting_year + 7) AS harvest_window, harvest_price,
       (harvest_price / (250 + 30 * (planting_year - 2014)) - 1) * 100 AS roi_pct,
       row_number() OVER (PARTITION BY market_id ORDER BY round(harvest_price) DESC, planting_year)::INT AS year_rank
FROM harvests
