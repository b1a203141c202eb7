-- Seven early-warning signals at each market's last month, and its overall risk.
-- needs: trend_metrics
WITH latest AS (
    SELECT market_id, price_vs_ma12 AS stretch, ma_gap AS trend, pct_3 AS momentum,
           last_value(climate IGNORE NULLS) OVER w AS climate,
           (avg(sold_kg) OVER (w ROWS 2 PRECEDING) / nullif(avg(sold_kg) OVER (w ROWS 11 PRECEDING), 0) - 1) * 100
               AS volume,
           (fx / nullif(lag(fx, 5) OVER w, 0) - 1) * 100 AS currency,
           (period_end - cycle_start) / 30.44 AS cycle
    FROM trend_metrics
    JOIN (FROM mean_panels WHERE grain = 'month') USING (market_id, period_end)
    LEFT JOIN markets USING (market_id)
    WINDOW w AS (PARTITION BY market_id ORDER BY period_end)
    QUALIFY row_number() OVER w >= 12 AND period_end = max(period_end) OVER (PARTITION BY market_id)
), rated AS (
    SELECT market_id, signal, reading,
           CASE signal
               WHEN 'stretch' THEN [reading > 30, reading > 15]
               WHEN 'trend' THEN [reading <= 0, reading <= 5]
               WHEN 'momentum' THEN [reading < -5, reading < 0]
               WHEN 'climate' THEN [reading < -0.5, reading < 0]
               WHEN 'volume' THEN [reading > 20, reading > 10]
               WHEN 'currency' THEN [reading <= -2, reading <= 0]
               WHEN 'cycle' THEN [reading > 42, reading > 30]
           END AS met,
           CASE WHEN met[1] THEN 'DANGER' WHEN met[2] THEN 'WARNING' WHEN NOT met[2] THEN 'OK' END AS status
    FROM latest UNPIVOT INCLUDE NULLS (reading FOR signal IN (COLUMNS(* EXCLUDE market_id)))
), tallies AS (
    SELECT market_id, count(*) FILTER (status = 'DANGER') AS dangers, count(*) FILTER (status = 'WARNING') AS warnings
    FROM rated GROUP BY market_id
)
SELECT market_id, signal, reading, status,
       CASE WHEN dangers >= 3 THEN 'HIGH' WHEN dangers = 2 OR warnings >= 3 THEN 'MODERATE' ELSE 'LOW' END AS overall
FROM rated JOIN tallies USING (market_id)
