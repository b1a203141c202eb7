-- Monthly prices beside cost, harvest, searches, climate, rival supply and season.
-- needs: monthly_cost_curve, producer_shares, collect_search_interest, mean_panels, dollar_price_study
WITH months AS (
    SELECT c.market_id, c.period_end, c.avg_price, cost_per_kg, production_mt, yield_kg_ha,
           s.price_idx, s.local_price_idx, s.plantation_idx, climate, export_mt, export_mt_ma12,
           (c.avg_price / nullif(avg(c.avg_price) OVER same_year, 0) - 1) * 100 AS seasonal_dev
    FROM monthly_cost_curve c
    JOIN dollar_price_study d ON d.market_id = c.market_id AND d.period_end = c.period_end
    JOIN mean_panels m ON m.market_id = c.market_id AND m.period_end = c.period_end AND grain = 'month'
    LEFT JOIN producer_shares p ON p.market_id = c.market_id AND yr = year(c.period_end) AND producer = 'home'
    LEFT JOIN collect_search_interest s ON s.market_id = c.market_id AND month_end = c.period_end
    WINDOW same_year AS (PARTITION BY c.market_id, year(c.period_end))
), searches AS (
    SELECT market_id, avg_price, unnest(['price', 'local']) AS kind, unnest([price_idx, local_price_idx]) AS idx
    FROM months
    WHERE price_idx IS NOT NULL
), tracking AS (
    SELECT market_id, kind, corr(avg_price, idx) AS r
    FROM searches
    WHERE idx IS NOT NULL
    GROUP BY ALL
    HAVING max(avg_price) - min(avg_price) >= 1e-6 AND max(idx) > min(idx)
)
SELECT m.*, p.r AS r_price_idx, l.r AS r_local_price_idx
FROM months m
LEFT JOIN tracking p ON p.market_id = m.market_id AND p.kind = 'price'
LEFT JOIN tracking l ON l.market_id = m.market_id AND l.kind = 'local'
