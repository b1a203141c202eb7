-- Monthly dollar prices beside the export and import figures, and the price's correlation with the exports.
-- needs: mean_panels, collect_trade_flows
WITH months AS (
    SELECT market_id, period_end, avg_price, avg_price / nullif(fx, 0) AS price_usd
    FROM mean_panels
    WHERE grain = 'month'
), flows AS (
    SELECT m.market_id, period_end, avg_price, flow_kind, best_kg / 1000 AS mt, value_usd AS usd,
           value_usd / if(best_kg < 1, 1, best_kg) AS unit_price
    FROM months m JOIN collect_trade_flows t ON t.market_id = m.market_id AND month_end = period_end
), means AS (
    SELECT market_id, period_end, flow_kind, if(count(*) OVER w = 12, avg(mt) OVER w, NULL) AS ma12
    FROM flows
    WHERE mt IS NOT NULL
    WINDOW w AS (PARTITION BY market_id, flow_kind ORDER BY period_end ROWS 11 PRECEDING)
), figures AS (
    FROM flows LEFT JOIN means USING (market_id, period_end, flow_kind)
), pairs AS (
    SELECT market_id, count(*) AS n_pairs, max(avg_price) - min(avg_price) >= 1e-6 AS moves,
           if(moves AND max(mt) - min(mt) >= 1e-6, corr(avg_price, mt), NULL) AS r_export_mt,
           if(moves AND max(usd) - min(usd) >= 1e-6, corr(avg_price, usd), NULL) AS r_export_usd,
           if(moves AND max(unit_price) - min(unit_price) >= 1e-6, corr(avg_price, unit_price), NULL) AS r_unit_price
    FROM flows
    WHERE flow_kind = 'export' AND unit_price IS NOT NULL
    GROUP BY market_id
)
SELECT m.*,
       e.mt AS export_mt, e.usd AS export_usd, e.unit_price AS export_unit_price, e.ma12 AS export_mt_ma12,
       i.mt AS import_mt, i.usd AS import_usd, i.unit_price AS import_unit_price, i.ma12 AS import_mt_ma12,
       coalesce(n_pairs, 0) AS n_pairs, r_export_mt, r_export_usd, r_unit_price AS r_export_unit_price
FROM months m
LEFT JOIN figures e ON e.market_id = m.market_id AND e.period_end = m.period_end AND e.flow_kind = 'export'
LEFT JOIN figures i ON i.market_id = m.market_id AND i.period_end = m.period_end AND i.flow_kind = 'import'
LEFT JOIN pairs p ON p.market_id = m.market_id
