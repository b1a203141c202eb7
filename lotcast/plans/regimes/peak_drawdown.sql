-- Each event's peak, later low and drawdown, and the indicators that led up to it.
-- needs: event_windows, trend_metrics
SELECT period_id, market_id,
       first(period_end ORDER BY e.avg_price DESC, period_end) AS peak_date, max(e.avg_price) AS peak_price,
       first(period_end ORDER BY e.avg_price, period_end) FILTER (month_offset > 0) AS low_date,
       min(e.avg_price) FILTER (month_offset > 0) AS low_price,
       (low_price / nullif(peak_price, 0) - 1) * 100 AS drawdown_pct,
       avg(price_vs_ma12) FILTER (month_offset BETWEEN -6 AND 0) AS pre_stretch,
       avg(std_3) FILTER (month_offset BETWEEN -6 AND 0) AS pre_volatility,
       avg(vol_vs_ma12) FILTER (month_offset BETWEEN -6 AND 0) AS pre_volume,
       avg(climate) FILTER (month_offset BETWEEN -6 AND 0) AS pre_climate
FROM event_windows e
JOIN trend_metrics USING (market_id, period_end)
JOIN (FROM mean_panels WHERE grain = 'month') USING (market_id, period_end)
GROUP BY period_id, market_id
