-- Each market's bear probabilities against what happened. The AUC is counted pair by pair.
-- needs: record_regime_calls, forward_targets
WITH calls AS (
    SELECT c.market_id, bear_probability AS p, bear
    FROM record_regime_calls c
    JOIN forward_targets t ON t.market_id = c.market_id AND horizon_days = 180 AND row_date = last_day(forecast_date)
    WHERE bear IS NOT NULL
), pairs AS (
    SELECT market_id, avg((sign(fell.p - held.p) + 1) / 2) AS auc
    FROM (FROM calls WHERE bear = 1) fell JOIN (FROM calls WHERE bear = 0) held USING (market_id)
    GROUP BY market_id
)
SELECT market_id, count(*) AS n, sum(bear)::BIGINT AS n_bear, auc,
       if(auc IS NULL, NULL, avg((p - bear) ^ 2)) AS brier,
       avg(((p > 0.5)::INT = bear)::INT) AS accuracy
FROM calls LEFT JOIN pairs USING (market_id)
GROUP BY market_id, auc
