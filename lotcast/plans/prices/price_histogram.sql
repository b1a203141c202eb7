-- Each market's daily prices in 50 equal bins.
-- needs: daily_bars
WITH binned AS (
    SELECT market_id, min(avg_price) OVER market AS lowest, max(avg_price) OVER market - lowest AS width,
           if(width = 0, 0, least(49, floor(50 * (avg_price - lowest) / width + 1e-9)))::INT AS bin
    FROM daily_bars
    WINDOW market AS (PARTITION BY market_id)
)
SELECT market_id, bin, count(*) AS n, lowest + bin * width / 50 AS bin_low, lowest + (bin + 1) * width / 50 AS bin_high
FROM binned
GROUP BY ALL
