-- Outside price drivers, ranked by their correlation with each market's price.
-- needs: daily_panel
SELECT market_id, driver, count(x) AS n, if(isfinite(corr(x, avg_price)), corr(x, avg_price), NULL) AS r,
       if(r IS NULL, NULL, row_number() OVER (PARTITION BY market_id ORDER BY round(r, 6) DESC NULLS LAST, driver))::INT
           AS driver_rank
FROM daily_panel UNPIVOT INCLUDE NULLS (x FOR driver IN (
    precipitation_mm, rain_mm, temp_max_c, humidity_pct, rival_rain_mm, rival_temp_max_c,
    fx, oil, gold, equity, climate, export_kg, export_usd,
    wedding_season, harvest_season, peak_harvest, pre_eid_period, pre_diwali_period))
GROUP BY market_id, driver
