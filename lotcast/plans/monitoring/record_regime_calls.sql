-- The last bear probability given for each market and date, with its label.
SELECT market_id, forecast_date, bear_probability,
       CASE WHEN bear_probability < 0.3 THEN 'LOW' WHEN bear_probability < 0.6 THEN 'MODERATE' ELSE 'HIGH' END
           AS regime_label,
       model_version, run_id
FROM forecast_runs
WHERE isfinite(bear_probability)
QUALIFY row_number() OVER (PARTITION BY market_id, forecast_date ORDER BY run_id DESC) = 1
