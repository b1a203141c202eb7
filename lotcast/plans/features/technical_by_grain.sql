-- The price and volume features at every grain.
-- needs: panel_rows
WITH numbered AS (
    SELECT *, avg_price AS p, row_number() OVER w - 1 AS earlier, avg_price - lag(avg_price) OVER w AS step
    FROM panel_rows
    WINDOW w AS (PARTITION BY market_id, grain ORDER BY row_date)
), framed AS (
    SELECT market_id, grain, row_date,
           lag(p, 1) OVER w AS lag_1, lag(p, 2) OVER w AS lag_2, lag(p, 3) OVER w AS lag_3, lag(p, 5) OVER w AS lag_5,
           lag(p, 7) OVER w AS lag_7, lag(p, 14) OVER w AS lag_14,
           lag(p, 21) OVER w AS lag_21, lag(p, 30) OVER w AS lag_30,
           if(earlier >= 3, avg(p) OVER w7, NULL) AS ma_7,
           if(earlier >= 7, avg(p) OVER w14, NULL) AS ma_14,
           if(earlier >= 15, avg(p) OVER w30, NULL) AS ma_30,
           if(earlier >= 30, avg(p) OVER (w ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING), NULL) AS ma_60,
           if(earlier >= 45, avg(p) OVER (w ROWS BETWEEN 90 PRECEDING AND 1 PRECEDING), NULL) AS ma_90,
           if(earlier >= 3, stddev_samp(p) OVER w7, NULL) AS std_7,
           if(earlier >= 7, stddev_samp(p) OVER w14, NULL) AS std_14,
           if(earlier >= 15, stddev_samp(p) OVER w30, NULL) AS std_30,
           if(earlier >= 14, min(p) OVER w14, NULL) AS min_14,
           if(earlier >= 30, min(p) OVER w30, NULL) AS min_30,
           if(earlier >= 14, max(p) OVER w14, NULL) AS max_14,
           if(earlier >= 30, max(p) OVER w30, NULL) AS max_30,
           (lag_1 / nullif(lag(p, 8) OVER w, 0) - 1) * 100 AS pct_7,
           (lag_1 / nullif(lag(p, 15) OVER w, 0) - 1) * 100 AS pct_14,
           (lag_1 / nullif(lag(p, 31) OVER w, 0) - 1) * 100 AS pct_30,
           if(earlier >= 15, sum(greatest(step, 0)) OVER w14 / 14, NULL) AS gain,
           sum(greatest(-step, 0)) OVER w14 / 14 AS loss,
           100 - 100 / (1 + gain / greatest(loss, 1e-10)) AS rsi_14,
           (lag_1 - ma_30) / (2 * greatest(std_30, 0.01)) AS boll_pos,
           if(ma_30 IS NULL, NULL, lag_1 / greatest(ma_30, 1) - 1) AS price_vs_ma30,
           if(ma_90 IS NULL, NULL, lag_1 / greatest(ma_90, 1) - 1) AS price_vs_ma90,
           if(earlier >= 3, avg(sold_kg) OVER w7, NULL) AS vol_ma_7,
           if(earlier >= 7, avg(sold_kg) OVER w14, NULL) AS vol_ma_14,
           if(earlier >= 15, avg(sold_kg) OVER w30, NULL) AS vol_ma_30,
           if(earlier >= 15, lag(sold_kg) OVER w / greatest(vol_ma_30, 1), NULL) AS vol_ratio,
           if(earlier >= 14, sum(sold_kg) OVER w14 / greatest(sum(arrived_kg) OVER w14, 1), NULL) AS sell_through_14,
           lag(max_price) OVER w / nullif(lag_1, 0) - 1 AS max_avg_spread
    FROM numbered
    WINDOW w AS (PARTITION BY market_id, grain ORDER BY row_date),
           w7 AS (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING),
           w14 AS (w ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING),
           w30 AS (w ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING)
)
SELECT * EXCLUDE (gain, loss) FROM framed
