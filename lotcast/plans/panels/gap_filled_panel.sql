-- The studies' covariates, filled forward, then backward, then with 0.
-- needs: daily_panel
WITH chosen AS (
    SELECT market_id, bar_date, avg_price, precipitation_mm, rain_mm, temp_max_c, temp_min_c, humidity_pct,
           rival_rain_mm, rival_temp_max_c, fx, oil, gold, equity, climate, COLUMNS('season|harvest|period|newyear')
    FROM daily_panel
)
SELECT market_id, bar_date, avg_price,
       coalesce(
           last_value(COLUMNS('_mm|_c$|_pct|fx|oil|gold|equity|climate') IGNORE NULLS) OVER so_far,
           first_value(COLUMNS('_mm|_c$|_pct|fx|oil|gold|equity|climate') IGNORE NULLS) OVER from_now,
           0),
       coalesce(COLUMNS('season|harvest|period|newyear'), 0),
       (19 - list_count([*COLUMNS(* EXCLUDE (market_id, bar_date, avg_price))]))::INT AS n_filled
FROM chosen
WINDOW so_far AS (PARTITION BY market_id ORDER BY bar_date),
       from_now AS (PARTITION BY market_id ORDER BY bar_date ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
