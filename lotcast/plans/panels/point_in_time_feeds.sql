-- For every bar, the monthly figures that had been published by its day.
-- needs: daily_bars, climate_history, collect_trade_flows, collect_search_interest
SELECT b.market_id, bar_date, climate_date, anomaly AS climate,
       e.month_end AS export_month, e.best_kg AS export_kg, i.month_end AS import_month, i.best_kg AS import_kg,
       s.month_end AS search_month, plantation_idx
FROM daily_bars b
ASOF LEFT JOIN climate_history ON bar_date >= climate_date + 14
ASOF LEFT JOIN (FROM collect_trade_flows WHERE flow_kind = 'export') e
    ON e.market_id = b.market_id AND bar_date >= e.month_end + 30
ASOF LEFT JOIN (FROM collect_trade_flows WHERE flow_kind = 'import') i
    ON i.market_id = b.market_id AND bar_date >= i.month_end + 30
ASOF LEFT JOIN collect_search_interest s ON s.market_id = b.market_id AND bar_date >= s.month_end + 7
