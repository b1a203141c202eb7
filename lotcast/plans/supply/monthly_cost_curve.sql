-- A production cost beside every monthly price, interpolated by row position.
-- needs: month_prices, latest_farm_years
WITH costed AS (
    SELECT m.market_id, period_end, avg_price, day_wage * 1.7 * 200 / 0.62 / 350 AS cost,
           row_number() OVER (PARTITION BY m.market_id ORDER BY period_end) AS i
    FROM month_prices m LEFT JOIN latest_farm_years f ON f.market_id = m.market_id AND yr = year(period_end)
), known AS (
    FROM costed WHERE cost IS NOT NULL
)
SELECT m.market_id, m.period_end, m.avg_price,
       coalesce(a.cost + (b.cost - a.cost) * (m.i - a.i) / (b.i - a.i), a.cost) AS cost_per_kg,
       m.cost IS NOT NULL AS is_known
FROM costed m
ASOF LEFT JOIN known a ON a.market_id = m.market_id AND m.i >= a.i
ASOF LEFT JOIN known b ON b.market_id = m.market_id AND m.i < b.i
