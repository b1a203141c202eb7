-- The four symbols' latest closes on every date that the quote history has.
WITH closes AS (
    SELECT quote_date,
           arg_max(close_px, line_id) FILTER (symbol = 'fx') AS fx,
           arg_max(close_px, line_id) FILTER (symbol = 'oil') AS oil,
           arg_max(close_px, line_id) FILTER (symbol = 'gold') AS gold,
           arg_max(close_px, line_id) FILTER (symbol = 'equity') AS equity
    FROM quote_days
    WHERE symbol IN ('fx', 'oil', 'gold', 'equity') AND quote_date IS NOT NULL AND isfinite(close_px)
    GROUP BY quote_date
)
SELECT quote_date, last_value(COLUMNS(* EXCLUDE quote_date) IGNORE NULLS) OVER (ORDER BY quote_date)
FROM closes
