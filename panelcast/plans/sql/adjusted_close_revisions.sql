-- uses: good_price_rows
WITH per_download AS (
  SELECT symbol, month, loaded_at, adjusted_close AS adj, lowest AS low, highest AS high FROM (
    SELECT *, min(adjusted_close) OVER (PARTITION BY symbol, month, loaded_at) AS lowest,
           max(adjusted_close) OVER (PARTITION BY symbol, month, loaded_at) AS highest,
           row_number() OVER (PARTITION BY symbol, month, loaded_at ORDER BY date DESC, line_no ASC) AS rn
    FROM good_price_rows WHERE adjusted_close IS NOT NULL) t WHERE rn = 1
)
SELECT symbol, month, count(*) AS n_downloads, min(low) AS min_adjusted, max(high) AS max_adjusted,
       arg_min(adj, loaded_at) AS first_adjusted, arg_max(adj, loaded_at) AS last_adjusted,
       CASE WHEN max(high) <> 0 THEN (max(high) - min(low)) / max(high) END AS spread
FROM per_download GROUP BY symbol, month HAVING count(*) >= 2
