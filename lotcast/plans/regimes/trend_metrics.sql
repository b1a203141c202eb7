-- Every month's indicators of trend, volatility, stretch, volume and rain.
-- needs: mean_panels
SELECT market_id, period_end, p AS avg_price,
       if(i >= 3, avg(p) OVER w3, NULL) AS ma_3,
       if(i >= 6, avg(p) OVER w6, NULL) AS ma_6,
       if(i >= 12, avg(p) OVER w12, NULL) AS ma_12,
       if(i >= 3, stddev_samp(p) OVER w3, NULL) AS std_3,
       if(i >= 6, stddev_samp(p) OVER w6, NULL) AS std_6,
       (p / nullif(lag(p, 3) OVER w, 0) - 1) * 100 AS pct_3,
       (p / nullif(lag(p, 6) OVER w, 0) - 1) * 100 AS pct_6,
       (p / nullif(lag(p, 12) OVER w, 0) - 1) * 100 AS pct_12,
       (sold_kg / nullif(lag(sold_kg, 3) OVER w, 0) - 1) * 100 AS volume_trend,
       (p / nullif(ma_12, 0) - 1) * 100 AS price_vs_ma12,
       if(i >= 12, (sold_kg / nullif(avg(sold_kg) OVER w12, 0) - 1) * 100, NULL) AS vol_vs_ma12,
       if(i >= 12, (rain_mm / nullif(avg(rain_mm) OVER w12, 0) - 1) * 100, NULL) AS rain_vs_ma12,
       (ma_3 / nullif(ma_12, 0) - 1) * 100 AS ma_gap,
       if(ma_3 > ma_12 + 1e-9, 1, 0) AS ma_above,
       sold_kg / greatest(arrived_kg, 1) * 100 AS sell_through,
       (p - avg(p) OVER w) / nullif(stddev_samp(p) OVER w, 0) AS zscore
FROM (
    SELECT * RENAME (avg_price AS p), row_number() OVER (PARTITION BY market_id ORDER BY period_end) AS i
    FROM mean_panels
    WHERE grain = 'month'
)
WINDOW w AS (PARTITION BY market_id ORDER BY period_end),
       w3 AS (w ROWS 2 PRECEDING), w6 AS (w ROWS 5 PRECEDING), w12 AS (w ROWS 11 PRECEDING)
