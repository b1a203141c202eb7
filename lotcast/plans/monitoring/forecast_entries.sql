-- Every usable entry of every run, with its place in the run's list.
SELECT market_id, forecast_date, p.horizon_days, forecast_date + p.horizon_days AS target_date, p.predicted_price,
       if(isfinite(p.lower_bound), p.lower_bound, NULL) AS lower_bound,
       if(isfinite(p.upper_bound), p.upper_bound, NULL) AS upper_bound,
       model_version, run_id, place
FROM (SELECT *, unnest(predictions) AS p, generate_subscripts(predictions, 1) AS place FROM forecast_runs)
WHERE p.horizon_days IS NOT NULL AND isfinite(p.predicted_price)
