-- Each market's monthly exports and imports, totalled by year.
-- needs: collect_trade_flows
SELECT market_id, flow_kind, year(month_end)::INT AS yr,
       coalesce(sum(best_kg), 0) / 1000 AS qty_mt, coalesce(sum(value_usd), 0) AS value_usd,
       count(best_kg) AS months_reported,
       avg(value_usd / greatest(best_kg, 1)) FILTER (best_kg IS NOT NULL) AS avg_unit_price
FROM collect_trade_flows
GROUP BY ALL
