-- The records that ticker pages show for their market's own product.
WITH pages AS (
    SELECT file_id, market_id, product,
           string_split(regexp_replace(regexp_replace(body, '<[^>]*>', '', 'g'), '\s+', ' ', 'g'), 'Spice:') AS pieces
    FROM landed_files JOIN markets USING (market_id)
    WHERE kind = 'ticker_page'
), pieces AS (
    SELECT file_id, market_id, product, generate_subscripts(pieces, 1) AS place, ltrim(unnest(pieces), ' ') AS piece
    FROM pages
), fields AS (
    SELECT file_id, market_id, place,
           regexp_extract(
               piece[length(product) + 1:],
               '^[^,]*, ?Date of Auction: ?(\d\d-[A-Za-z]{3}-\d{4}) ?, ?Auctioneer:(.*?), ?'
               || 'No\.of lots: ?(\d+(?:\.\d+)?) ?, ?Qty Arrived \(Kgs\): ?(\d+(?:\.\d+)?) ?, ?'
               || 'Qty Sold \(Kgs\): ?(\d+(?:\.\d+)?) ?, ?Max Price \(Rs\./Kg\): ?(\d+(?:\.\d+)?) ?, ?'
               || 'Avg\. Price \(Rs\./Kg\): ?(\d+(?:\.\d+)?)',
               ['dated', 'house', 'lots', 'arrived', 'sold', 'highest', 'mean']) AS f
    FROM pieces
    WHERE place > 1 AND starts_with(piece, product)
)
SELECT file_id, row_number() OVER (PARTITION BY file_id ORDER BY place)::INT AS record_no, market_id,
       try_strptime(f.dated, '%d-%b-%Y')::DATE AS auction_date, trim(f.house, ' ') AS auctioneer,
       f.lots::DOUBLE AS lots, f.arrived::DOUBLE AS arrived_kg, f.sold::DOUBLE AS sold_kg,
       f.highest::DOUBLE AS max_price, f.mean::DOUBLE AS avg_price
FROM fields
WHERE f.dated <> ''
QUALIFY bool_and(auction_date IS NOT NULL) OVER (PARTITION BY file_id)
