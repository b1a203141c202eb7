-- The months with a moving-average crossover, a surge or a slump.
-- needs: trend_metrics
SELECT market_id, period_end, if(ma_above = 1, 'BULLISH', 'BEARISH') AS signal, avg_price, pct_3, ma_3, ma_12
FROM trend_metrics
QUALIFY ma_above <> lag(ma_above) OVER (PARTITION BY market_id ORDER BY period_end)
UNION ALL
SELECT market_id, period_end, if(pct_3 > 0, 'SURGE', 'SLUMP'), avg_price, pct_3, ma_3, ma_12
FROM trend_metrics
WHERE abs(pct_3) > 15
