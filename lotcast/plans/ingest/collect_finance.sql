-- The four symbols' latest closes by date, with landed files beating the history.
-- needs: quote_file_closes
WITH closes AS (
    SELECT symbol, quote_date, close_px
    FROM (FROM quote_days UNION ALL BY NAME FROM quote_file_closes)
    WHERE symbol IN ('fx', 'oil', 'gold', 'equity') AND quote_date IS NOT NULL AND isfinite(close_px)
    QUALIFY row_number() OVER (PARTITION BY symbol, quote_date ORDER BY file_id DESC NULLS LAST, line_id DESC) = 1
)
SELECT DISTINCT quote_date,
       last_value(if(symbol = 'fx', close_px, NULL) IGNORE NULLS) OVER so_far AS fx,
       last_value(if(symbol = 'oil', close_px, NULL) IGNORE NULLS) OVER so_far AS oil,
       last_value(if(symbol = 'gold', close_px, NULL) IGNORE NULLS) OVER so_far AS gold,
       last_value(if(symbol = 'equity', close_px, NULL) IGNORE NULLS) OVER so_far AS equity
FROM closes
WINDOW so_far AS (ORDER BY quote_date)
