-- Every week's price and all 78 weekly features.
-- needs: features_by_grain, supply_features
SELECT * EXCLUDE (grain)
FROM (SELECT * RENAME (row_date AS period_end) FROM features_by_grain WHERE grain = 'week')
JOIN supply_features USING (market_id, grain, period_end)
