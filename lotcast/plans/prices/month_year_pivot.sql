-- Each market's mean prices as years by months.
-- needs: month_prices
FROM (SELECT market_id, year(period_end)::INT AS yr, strftime(period_end, 'm%m') AS name, avg_price FROM month_prices)
PIVOT (max(avg_price) FOR name IN ('m01', 'm02', 'm03', 'm04', 'm05', 'm06', 'm07', 'm08', 'm09', 'm10', 'm11', 'm12'))
