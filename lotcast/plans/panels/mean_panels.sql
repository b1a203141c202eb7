-- Each week and month as it was on average.
-- needs: panel_periods
SELECT market_id, grain, period_end, avg(avg_price) AS avg_price, max(max_price) AS max_price,
       sum(sold_kg) AS sold_kg, sum(arrived_kg) AS arrived_kg,
       coalesce(sum(COLUMNS(['rain_mm', 'rival_rain_mm'])), 0),
       sum(n_auctions)::BIGINT AS n_auctions,
       count(*) FILTER (rain_mm > 1) AS rain_days,
       avg(COLUMNS(['temp_max_c', 'temp_min_c', 'humidity_pct'])),
       arg_max(COLUMNS(['fx', 'oil', 'gold', 'equity', 'climate']), bar_date),
       max(COLUMNS([
           'wedding_season', 'harvest_season', 'peak_harvest',
           'pre_eid_period', 'pre_diwali_period', 'pre_onam_period', 'xmas_newyear']))
FROM panel_periods
GROUP BY market_id, grain, period_end
