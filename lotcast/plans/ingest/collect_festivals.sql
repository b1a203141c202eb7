-- The latest flags of each calendar day.
SELECT * EXCLUDE line_id
FROM festival_days
WHERE cal_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY cal_date ORDER BY line_id DESC) = 1
