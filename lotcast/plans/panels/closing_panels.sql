-- Each week and month as it closed. arg_max skips null values.
-- needs: panel_periods
SELECT market_id, grain, period_end,
       arg_max(avg_price, bar_date) AS avg_price, arg_max(max_price, bar_date) AS max_price,
       sum(sold_kg) AS sold_kg, sum(arrived_kg) AS arrived_kg,
       coalesce(sum(COLUMNS(['rain_mm', 'rival_rain_mm'])), 0),
       avg(COLUMNS(['n_auctions', 'price_disp_cv', 'price_range_pct', 'unsold_pct', 'avg_lot_kg'])),
       arg_max(COLUMNS(['temp_max_c', 'humidity_pct', 'fx', 'oil', 'gold', 'equity', 'climate']), bar_date),
       arg_max(COLUMNS(['export_kg', 'export_usd', 'import_kg', 'import_usd']), bar_date),
       arg_max(COLUMNS(['price_idx', 'plantation_idx']), bar_date),
       arg_max(COLUMNS([
           'wedding_season', 'harvest_season', 'peak_harvest',
           'pre_eid_period', 'pre_diwali_period', 'pre_onam_period', 'xmas_newyear']), bar_date)
FROM panel_periods
GROUP BY market_id, grain, period_end
