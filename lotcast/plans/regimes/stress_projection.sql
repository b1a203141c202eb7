-- Three paths of monthly returns, compounded step by step with a floor of 500.
-- needs: month_prices
WITH RECURSIVE steps AS (
    SELECT market_id, unnest(['soft', 'bull', 'crash']) AS scenario,
           unnest([[-0.005, -0.025, -0.005], [0.02, -0.005, -0.02], [-0.035, -0.025, 0.005]]) AS rates,
           base_price, 0 AS step, base_price AS price
    FROM (SELECT market_id, arg_max(avg_price, period_end) AS base_price FROM month_prices GROUP BY market_id)
    UNION ALL
    SELECT market_id, scenario, rates, base_price, step + 1, greatest(500, price * (1 + rates[least(step // 6, 2) + 1]))
    FROM steps
    WHERE step < 24
)
SELECT market_id, scenario, base_price,
       max(price) FILTER (step = 6) AS price_6,
       max(price) FILTER (step = 12) AS price_12,
       max(price) FILTER (step = 24) AS price_24,
       (min(price) / nullif(base_price, 0) - 1) * 100 AS worst_change_pct
FROM steps
WHERE step > 0
GROUP BY market_id, scenario, base_price
