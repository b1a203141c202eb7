-- Each market's monthly export and import totals, with the more reliable weight.
WITH months AS (
    SELECT market_id, flow_kind, last_day(make_date(period_code // 100, period_code % 100, 1)) AS month_end,
           if(isfinite(value_usd), value_usd, NULL) AS value_usd,
           if(isfinite(qty_kg), qty_kg, NULL) AS qty_kg,
           if(isfinite(net_wgt_kg), net_wgt_kg, NULL) AS net_wgt_kg
    FROM trade_flows
    WHERE partner = 'World' AND flow_kind IN ('export', 'import')
      AND period_code BETWEEN 100000 AND 999999 AND period_code % 100 BETWEEN 1 AND 12
    QUALIFY row_number() OVER (PARTITION BY market_id, flow_kind, period_code ORDER BY line_id DESC) = 1
)
SELECT *, if(flow_kind = 'export', coalesce(nullif(qty_kg, 0), net_wgt_kg), net_wgt_kg) AS best_kg
FROM months
