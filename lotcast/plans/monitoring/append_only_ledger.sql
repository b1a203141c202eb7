-- The first forecast given for each market, date and horizon.
-- needs: forecast_entries
SELECT * EXCLUDE place FROM forecast_entries
QUALIFY row_number() OVER (PARTITION BY market_id, forecast_date, horizon_days ORDER BY run_id, place) = 1
