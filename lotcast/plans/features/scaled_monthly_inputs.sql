-- The 90-day model's inputs, median-filled and standardized by the training months.
-- needs: monthly_features, forward_targets
WITH months AS (
    SELECT f.*, log_return IS NOT NULL AS is_train
    FROM monthly_features f
    JOIN forward_targets t ON t.market_id = f.market_id AND row_date = period_end AND horizon_days = 90
    QUALIFY count(log_return) OVER (PARTITION BY f.market_id) > 20
), completed AS (
    SELECT market_id, period_end, feature, is_train,
           coalesce(reading, median(reading) OVER (PARTITION BY market_id, feature), 0) AS filled
    FROM months UNPIVOT INCLUDE NULLS (reading FOR feature IN (
        lag_1, lag_2, lag_3, lag_5, lag_7, lag_14, lag_21, lag_30, ma_7, ma_14, month_sin, month_cos, humidity_ma_28,
        climate_lag1, climate_lag6m, climate_lag12m, climate_phase,
        export_mt_3, export_pct_12, export_unit_price, import_mt_3, import_pct_12,
        price_to_cost, months_since_trough, cycle_age_norm, plantation_ma12, price_interest, vol_vs_2yr))
), moments AS (
    SELECT market_id, feature, avg(filled) AS mean, stddev_pop(filled) AS deviation
    FROM completed WHERE is_train GROUP BY ALL
)
SELECT completed.*, (filled - mean) / if(deviation < 1e-9, 1, deviation) AS scaled
FROM completed JOIN moments USING (market_id, feature)
