WITH ent AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol,
         bool_or(region_code IN (SELECT region_code FROM indicator_series WHERE indicator = 'cpi_value')) AS has_panel
  FROM entities GROUP BY 1
), price AS (
  SELECT upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1),
               '_monthly_stock_data\.csv$', ''), '^\s+|\s+$', '', 'g')) AS symbol,
         count(DISTINCT (source_file, loaded_at)) AS downloads
  FROM quote_rows GROUP BY 1
), ratio AS (
  SELECT upper(regexp_replace(split_part(regexp_extract(source_file, '([^/]*)$', 1), '_', 1), '^\s+|\s+$', '', 'g')) AS symbol,
         count(DISTINCT source_file) AS workbooks
  FROM ratio_obs GROUP BY 1
), req AS (
  SELECT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, count(*) AS requests
  FROM forecast_requests GROUP BY 1
), syms AS (
  SELECT symbol FROM ent UNION SELECT symbol FROM price UNION SELECT symbol FROM ratio UNION SELECT symbol FROM req
)
SELECT s.symbol, ent.symbol IS NOT NULL AS in_entities, coalesce(price.downloads, 0) AS price_downloads,
       coalesce(ratio.workbooks, 0) AS ratio_workbooks, coalesce(req.requests, 0) AS requests,
       ent.has_panel AS region_has_panel
FROM syms s LEFT JOIN ent USING (symbol) LEFT JOIN price USING (symbol) LEFT JOIN ratio USING (symbol)
LEFT JOIN req USING (symbol)
