-- Each market's newest price, and the latest known value of each daily feature.
-- needs: daily_features
SELECT market_id, feature, max(bar_date) AS bar_date, arg_max(avg_price, bar_date) AS anchor,
       coalesce(arg_max(reading, bar_date), 0) AS feature_value,
       max(bar_date) FILTER (reading IS NOT NULL) AS value_date
FROM daily_features UNPIVOT INCLUDE NULLS (reading FOR feature IN (COLUMNS(* EXCLUDE (market_id, bar_date, avg_price))))
GROUP BY market_id, feature
