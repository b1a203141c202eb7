-- Every month's structural features. A row confirms the trough that lies six rows before it.
-- needs: closing_panels
WITH smoothed AS (
    SELECT *, if(row_number() OVER w >= 30, avg(avg_price) OVER (w ROWS 29 PRECEDING), NULL) AS smooth
    FROM closing_panels
    WHERE grain = 'month'
    WINDOW w AS (PARTITION BY market_id ORDER BY period_end)
), confirmed AS (
    SELECT *,
           if(lag(smooth, 6) OVER w <= min(smooth) OVER (w ROWS 12 PRECEDING), lag(period_end, 6) OVER w, NULL)
               AS trough
    FROM smoothed
    WINDOW w AS (PARTITION BY market_id ORDER BY period_end)
)
SELECT market_id, period_end,
       lag(avg_price) OVER w / (212 * pow(1.052, (period_end - DATE '2014-01-01') / 365.25) * 1.7 * 200 / 0.62 / 350)
           AS price_to_cost,
       (period_end - max(trough) OVER w) / 30.44 AS months_since_trough,
       months_since_trough / 48 AS cycle_age_norm,
       if(count(plantation_idx) OVER year >= 6, avg(plantation_idx) OVER year, NULL) AS plantation_ma12,
       price_idx::DOUBLE AS price_interest,
       if(count(*) OVER w24 >= 12, avg(sold_kg) OVER w3 / greatest(avg(sold_kg) OVER w24, 1), NULL) AS vol_vs_2yr
FROM confirmed
WINDOW w AS (PARTITION BY market_id ORDER BY period_end),
       year AS (w ROWS 11 PRECEDING),
       w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w24 AS (w ROWS BETWEEN 24 PRECEDING AND 1 PRECEDING)
