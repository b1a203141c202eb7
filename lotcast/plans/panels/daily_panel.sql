-- Every bar with its weather, quotes, climate, festivals, trade and search interest.
-- needs: daily_bars, weather_history, finance_history, climate_history
-- needs: collect_festivals, collect_trade_flows, collect_search_interest
SELECT b.*,
       home.* EXCLUDE (region_id, obs_date),
       rival.precipitation_mm AS rival_precipitation_mm, rival.rain_mm AS rival_rain_mm,
       rival.temp_max_c AS rival_temp_max_c, rival.temp_min_c AS rival_temp_min_c,
       last_value(q.fx IGNORE NULLS) OVER so_far AS fx,
       last_value(q.oil IGNORE NULLS) OVER so_far AS oil,
       last_value(q.gold IGNORE NULLS) OVER so_far AS gold,
       last_value(q.equity IGNORE NULLS) OVER so_far AS equity,
       c.anomaly AS climate,
       f.* EXCLUDE (cal_date),
       e.best_kg AS export_kg, e.value_usd AS export_usd, i.best_kg AS import_kg, i.value_usd AS import_usd,
       s.price_idx, s.plantation_idx
FROM daily_bars b
LEFT JOIN markets m ON m.market_id = b.market_id
LEFT JOIN weather_history home ON home.region_id = m.home_region_id AND home.obs_date = bar_date
LEFT JOIN weather_history rival ON rival.region_id = m.rival_region_id AND rival.obs_date = bar_date
LEFT JOIN finance_history q ON quote_date = bar_date
LEFT JOIN collect_festivals f ON cal_date = bar_date
ASOF LEFT JOIN climate_history c ON bar_date >= climate_date
ASOF LEFT JOIN (FROM collect_trade_flows WHERE flow_kind = 'export') e
    ON e.market_id = b.market_id AND bar_date >= e.month_end
ASOF LEFT JOIN (FROM collect_trade_flows WHERE flow_kind = 'import') i
    ON i.market_id = b.market_id AND bar_date >= i.month_end
ASOF LEFT JOIN collect_search_interest s ON s.market_id = b.market_id AND bar_date >= s.month_end
WINDOW so_far AS (PARTITION BY b.market_id ORDER BY bar_date)
