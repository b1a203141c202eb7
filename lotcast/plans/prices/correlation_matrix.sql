-- The correlations among each market's daily auction measures.
-- needs: daily_bars
WITH measures AS (
    SELECT market_id, bar_date, name, x
    FROM daily_bars
    UNPIVOT INCLUDE NULLS (x FOR name IN (lots, arrived_kg, sold_kg, max_price, avg_price, n_auctions))
)
SELECT market_id, a.name AS column_a, b.name AS column_b, count(a.x + b.x) AS n,
       if(isfinite(corr(a.x, b.x)), corr(a.x, b.x), NULL) AS r
FROM measures a JOIN measures b USING (market_id, bar_date)
GROUP BY ALL
