-- The auction reports in the first HTML table of each history file.
WITH tables AS (
    SELECT file_id, market_id,
           regexp_extract_all(regexp_extract(body, '(?is)<table[^>]*>(.*?)</table>', 1), '(?is)<tr.*?</tr>') AS trs
    FROM landed_files
    WHERE kind = 'history_table' AND market_id IS NOT NULL
), marked_up AS (
    SELECT file_id, market_id, generate_subscripts(trs, 1) AS row_no,
           regexp_extract_all(unnest(trs), '(?is)<t[dh][^>]*>(.*?)</t[dh]>', 1) AS cells
    FROM tables
), texts AS (
    SELECT file_id, row_no, market_id,
           [regexp_replace(cell, '<[^>]*>', '', 'g')
                .replace('&lt;', '<').replace('&gt;', '>').replace('&quot;', '"')
                .replace('&#39;', '''').replace('&nbsp;', ' ').replace('&amp;', '&')
                .regexp_replace('\s+', ' ', 'g').trim(' ')
            FOR cell IN cells] AS t
    FROM marked_up
    WHERE len(cells) = 7
), parsed AS (
    SELECT *,
           try_strptime(t[1], ['%d-%b-%Y', '%Y-%m-%d', '%m/%d/%Y'])::DATE AS auction_date,
           [TRY_CAST(regexp_extract(replace(cell, ',', ''), '^-?\d+(\.\d+)?$') AS DOUBLE) FOR cell IN t] AS n
    FROM texts
)
SELECT file_id, row_no::INT AS row_no, market_id, auction_date, nullif(t[2], '') AS auctioneer,
       n[3] AS lots, n[4] AS arrived_kg, n[5] AS sold_kg, n[6] AS max_price, n[7] AS avg_price
FROM parsed
WHERE auction_date IS NOT NULL AND n[7] IS NOT NULL
