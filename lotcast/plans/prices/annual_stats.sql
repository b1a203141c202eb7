-- Each market's years, summarised and ranked.
-- needs: daily_panel
WITH years AS (
    SELECT market_id, year(bar_date)::INT AS yr, count(*) AS trading_days, count(*) >= 30 AS enough_days,
           avg(avg_price) AS avg_price, min(avg_price) AS min_price, max(avg_price) AS peak_price,
           stddev_samp(avg_price) AS price_std, max(max_price) AS max_price,
           sum(sold_kg) / 1000 AS sold_mt, sum(arrived_kg) / 1000 AS arrived_mt, coalesce(sum(rain_mm), 0) AS rain_mm,
           avg(fx) AS avg_fx, avg(climate) AS avg_climate
    FROM daily_panel
    GROUP BY market_id, yr
)
SELECT *,
       (avg_price / nullif(lag(avg_price) OVER (PARTITION BY market_id ORDER BY yr), 0) - 1) * 100 AS yoy_pct,
       sold_mt * 1000 / greatest(arrived_mt * 1000, 1) * 100 AS sell_through_pct,
       avg_price * sold_mt * 1000 / 1e7 AS revenue,
       row_number() OVER (PARTITION BY market_id ORDER BY avg_price DESC, yr)::INT AS price_rank
FROM years
