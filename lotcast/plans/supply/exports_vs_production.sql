-- The rival producer's yearly world exports and unit value, beside its harvest.
-- needs: yearly_exports, latest_farm_years
SELECT market_id, yr, value_usd, net_wgt_kg / 1000 AS export_mt,
       if(net_wgt_kg > 0, value_usd / net_wgt_kg, 0) AS unit_value, rival_production_mt AS production_mt
FROM yearly_exports LEFT JOIN latest_farm_years USING (market_id, yr)
WHERE partner = 'World'
