-- Each market's latest exports by partner and year, with unknown amounts as 0.
SELECT market_id, partner, period_code AS yr,
       if(isfinite(value_usd), value_usd, 0) AS value_usd, if(isfinite(net_wgt_kg), net_wgt_kg, 0) AS net_wgt_kg
FROM trade_flows
WHERE flow_kind = 'export' AND period_code BETWEEN 1000 AND 9999
QUALIFY row_number() OVER (PARTITION BY market_id, partner, period_code ORDER BY line_id DESC) = 1
