-- The weather and climate features at every grain. Monthly rows need fewer values and look back a year in 12 rows.
-- needs: panel_rows
SELECT market_id, grain, row_date,
       if(count(rain_mm) OVER w28 >= 28 // part, sum(rain_mm) OVER w28, NULL) AS rain_cum_28,
       if(count(rain_mm) OVER w56 >= 56 // part, sum(rain_mm) OVER w56, NULL) AS rain_cum_56,
       if(count(rain_mm) OVER w91 >= 91 // part, sum(rain_mm) OVER w91, NULL) AS rain_cum_91,
       if(count(rain_mm) OVER w182 >= 182 // part, sum(rain_mm) OVER w182, NULL) AS rain_cum_182,
       CASE
           WHEN grain <> 'month' AND count(rain_mm) OVER w365 >= 180
               THEN rain_cum_28 - avg(rain_mm) OVER w365 * 28 / 365
           WHEN grain = 'month' AND count(rain_mm) OVER w12 >= 6
               THEN sum(rain_mm) OVER w28 - avg(rain_mm) OVER w12 / 12
       END AS rain_anomaly,
       if(count(rival_rain_mm) OVER w28 >= 28 // part, sum(rival_rain_mm) OVER w28, NULL) AS rival_rain_cum_28,
       if(count(rival_rain_mm) OVER w91 >= 91 // part, sum(rival_rain_mm) OVER w91, NULL) AS rival_rain_cum_91,
       if(count(rival_rain_mm) OVER w182 >= 182 // part, sum(rival_rain_mm) OVER w182, NULL) AS rival_rain_cum_182,
       if(count(temp_max_c) OVER w28 >= 14, avg(temp_max_c) OVER w28, NULL) AS temp_ma_28,
       if(count(humidity_pct) OVER w28 >= 14, avg(humidity_pct) OVER w28, NULL) AS humidity_ma_28,
       lag(climate) OVER w AS climate_lag1,
       if(grain = 'month', lag(climate, 6) OVER w, lag(climate, 182) OVER w) AS climate_lag6m,
       if(grain = 'month', lag(climate, 12) OVER w, lag(climate, 365) OVER w) AS climate_lag12m,
       CASE WHEN climate_lag1 > 0.5 THEN 1 WHEN climate_lag1 < -0.5 THEN -1 ELSE 0 END AS climate_phase
FROM (SELECT *, if(grain = 'month', 4, 2) AS part FROM panel_rows)
WINDOW w AS (PARTITION BY market_id, grain ORDER BY row_date),
       w12 AS (w ROWS BETWEEN 12 PRECEDING AND 1 PRECEDING),
       w28 AS (w ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING),
       w56 AS (w ROWS BETWEEN 56 PRECEDING AND 1 PRECEDING),
       w91 AS (w ROWS BETWEEN 91 PRECEDING AND 1 PRECEDING),
       w182 AS (w ROWS BETWEEN 182 PRECEDING AND 1 PRECEDING),
       w365 AS (w ROWS BETWEEN 365 PRECEDING AND 1 PRECEDING)
