-- Each market's 15 largest export destinations and their yearly shares.
-- needs: yearly_exports
WITH totals AS (
    SELECT *, sum(value_usd) OVER buyer AS total_value_usd, sum(net_wgt_kg) OVER buyer AS total_kg,
           count(*) OVER buyer AS n_years, sum(value_usd) OVER (PARTITION BY market_id, yr) AS year_value
    FROM yearly_exports
    WHERE partner <> 'World'
    WINDOW buyer AS (PARTITION BY market_id, partner)
)
SELECT market_id, partner, yr,
       dense_rank() OVER (PARTITION BY market_id ORDER BY total_value_usd DESC, partner)::INT AS partner_rank,
       total_value_usd, total_kg, n_years, value_usd, if(year_value > 0, value_usd / year_value * 100, 0) AS share_pct
FROM totals
QUALIFY partner_rank <= 15
