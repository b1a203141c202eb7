-- Each month's price and volume against its own year's mean, averaged over the years.
-- needs: month_prices
WITH indexed AS (
    SELECT market_id, month(period_end)::INT AS month_no,
           avg_price / nullif(avg(avg_price) OVER own_year, 0) * 100 AS price,
           sold_kg / nullif(avg(sold_kg) OVER own_year, 0) * 100 AS volume
    FROM month_prices
    WINDOW own_year AS (PARTITION BY market_id, year(period_end))
)
SELECT market_id, month_no, count(price) AS n_years, avg(price) AS price_index, stddev_samp(price) AS price_std,
       price_std / sqrt(n_years) AS price_se, avg(volume) AS volume_index,
       (max(price_index) OVER market - min(price_index) OVER market) / 2 AS swing
FROM indexed
GROUP BY market_id, month_no
WINDOW market AS (PARTITION BY market_id)
