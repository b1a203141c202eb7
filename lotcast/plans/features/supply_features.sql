-- Every week's and month's features of exports and imports.
-- needs: closing_panels
WITH carried AS (
    SELECT *, last_value(export_kg IGNORE NULLS) OVER w AS exported,
           last_value(import_kg IGNORE NULLS) OVER w AS imported
    FROM closing_panels
    WINDOW w AS (PARTITION BY market_id, grain ORDER BY period_end)
)
SELECT market_id, grain, period_end,
       sum(export_kg) OVER (w ROWS 2 PRECEDING) / 1000 AS export_mt_3,
       (exported / nullif(lag(exported, 12) OVER w, 0) - 1) * 100 AS export_pct_12,
       if(export_kg IS NULL, NULL, export_usd / greatest(export_kg, 1)) AS export_unit_price,
       sum(import_kg) OVER (w ROWS 2 PRECEDING) / 1000 AS import_mt_3,
       (imported / nullif(lag(imported, 12) OVER w, 0) - 1) * 100 AS import_pct_12
FROM carried
WINDOW w AS (PARTITION BY market_id, grain ORDER BY period_end)
