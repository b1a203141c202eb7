-- The seasonal features at every grain.
-- needs: panel_rows
SELECT market_id, grain, row_date,
       sin(2 * pi() * month(row_date) / 12) AS month_sin, cos(2 * pi() * month(row_date) / 12) AS month_cos,
       sin(2 * pi() * week(row_date) / 52) AS week_sin, cos(2 * pi() * week(row_date) / 52) AS week_cos,
       wedding_season, harvest_season, peak_harvest, pre_eid_period, pre_diwali_period, pre_onam_period, xmas_newyear,
       (month(row_date) BETWEEN 3 AND 5)::INT AS is_lean,
       (month(row_date) IN (8, 9, 12, 1))::INT AS is_strong
FROM panel_rows
