-- Each market's latest search indices per month.
SELECT market_id, last_day(month_date) AS month_end,
       price_idx, cultivation_idx, farming_idx, local_price_idx, plantation_idx
FROM search_interest
WHERE month_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY market_id, month_end ORDER BY line_id DESC) = 1
