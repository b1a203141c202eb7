-- The next-day study's target and features. Only a missing maximum can leave a gap after 60 rows.
-- needs: floored_daily_bars
SELECT market_id, bar_date, p AS avg_price,
       lag(p, 1) OVER w AS lag_1, lag(p, 2) OVER w AS lag_2, lag(p, 3) OVER w AS lag_3, lag(p, 5) OVER w AS lag_5,
       lag(p, 7) OVER w AS lag_7, lag(p, 14) OVER w AS lag_14, lag(p, 21) OVER w AS lag_21, lag(p, 30) OVER w AS lag_30,
       avg(p) OVER w3 AS roll_mean_3, avg(p) OVER w7 AS roll_mean_7, avg(p) OVER w14 AS roll_mean_14,
       avg(p) OVER w30 AS roll_mean_30, avg(p) OVER w60 AS roll_mean_60,
       stddev(p) OVER w3 AS roll_std_3, stddev(p) OVER w7 AS roll_std_7, stddev(p) OVER w14 AS roll_std_14,
       stddev(p) OVER w30 AS roll_std_30, stddev(p) OVER w60 AS roll_std_60,
       avg(sold_kg) OVER w3 AS sold_mean_3, avg(sold_kg) OVER w7 AS sold_mean_7, avg(sold_kg) OVER w14 AS sold_mean_14,
       avg(sold_kg) OVER w30 AS sold_mean_30, avg(sold_kg) OVER w60 AS sold_mean_60,
       lag_1 - lag_2 AS change_1, lag_1 - lag(p, 8) OVER w AS change_7,
       lag_1 / lag_2 - 1 AS return_1, lag_1 / lag(p, 8) OVER w - 1 AS return_7,
       lag(sold_kg / greatest(arrived_kg, 1)) OVER w AS sell_ratio,
       lag(max_price / greatest(p, 1)) OVER w AS max_ratio,
       month(bar_date)::INT AS month_no, isodow(bar_date)::INT - 1 AS weekday_no,
       quarter(bar_date)::INT AS quarter_no, week(bar_date)::INT AS iso_week,
       sin(2 * pi() * month_no / 12) AS month_sin, cos(2 * pi() * month_no / 12) AS month_cos,
       (bar_date - lag(bar_date) OVER w)::INT AS days_gap
FROM (SELECT * RENAME (avg_price AS p) FROM floored_daily_bars)
WINDOW w AS (PARTITION BY market_id ORDER BY bar_date),
       w3 AS (w ROWS BETWEEN 3 PRECEDING AND 1 PRECEDING),
       w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
       w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
       w30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING),
       w60 AS (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING)
QUALIFY row_number() OVER w > 60 AND max_ratio IS NOT NULL
