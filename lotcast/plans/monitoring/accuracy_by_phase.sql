-- Errors by the climate phase and by the regime call at forecast time.
-- needs: validate_forecasts, climate_history, record_regime_calls
WITH classified AS (
    SELECT v.*, 'climate' AS basis,
           CASE WHEN anomaly > 0.5 THEN 'WARM' WHEN anomaly < -0.5 THEN 'COOL' ELSE 'NEUTRAL' END AS phase
    FROM validate_forecasts v ASOF LEFT JOIN climate_history ON forecast_date >= climate_date
    UNION ALL
    SELECT v.*, 'regime', coalesce(regime_label, 'NONE')
    FROM validate_forecasts v
    ASOF LEFT JOIN record_regime_calls c ON c.market_id = v.market_id AND v.forecast_date >= c.forecast_date
)
SELECT basis, phase, horizon_days, count(*) AS n,
       avg(pct_error) AS mape, avg(abs_error) AS mae, sqrt(avg(abs_error ^ 2)) AS rmse
FROM classified
GROUP BY ALL
