-- Normalised requests with status, step, horizon and cleaned lists.
WITH ent AS (SELECT DISTINCT upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol FROM entities),
req AS (
  SELECT request_id, upper(regexp_replace(symbol, '^\s+|\s+$', '', 'g')) AS symbol, target, n_years, models,
         compare_symbols FROM forecast_requests
), cmp AS (
  SELECT r.request_id, list_sort(list_distinct(list(c.s) FILTER (WHERE c.s IN (SELECT symbol FROM ent) AND c.s <> r.symbol))) AS cs
  FROM req r, LATERAL (SELECT upper(regexp_replace(unnest(r.compare_symbols), '^\s+|\s+$', '', 'g')) AS s) c
  GROUP BY r.request_id
)
SELECT r.request_id, r.symbol, r.target,
       CASE WHEN r.symbol NOT IN (SELECT symbol FROM ent) THEN 'unknown_symbol'
            WHEN r.target NOT IN ('price', 'pe_ratio', 'roe') OR r.target IS NULL THEN 'bad_target'
            WHEN r.n_years IS NULL OR r.n_years < 1 OR r.n_years > 3 THEN 'bad_horizon'
            ELSE 'ok' END AS status,
       (CASE WHEN r.target = 'price' THEN 1 WHEN r.target IN ('pe_ratio', 'roe') THEN 3 END)::INT AS step_months,
       (CASE WHEN r.symbol IN (SELECT symbol FROM ent) AND r.target IN ('price', 'pe_ratio', 'roe')
                  AND r.n_years BETWEEN 1 AND 3
             THEN CASE WHEN r.target = 'price' THEN 12 ELSE 4 END * r.n_years END)::INT AS horizon,
       list_sort(list_distinct(r.models)) AS models,
       coalesce(c.cs, []::VARCHAR[]) AS compare_symbols
FROM req r LEFT JOIN cmp c USING (request_id)
