-- uses: validated_requests, curated_ratios
WITH ok AS (
  SELECT request_id, symbol, CASE target WHEN 'pe_ratio' THEN 'pe' ELSE 'roe' END AS metric, compare_symbols
  FROM validated_requests
  WHERE status = 'ok' AND target IN ('pe_ratio', 'roe') AND len(compare_symbols) > 0
), ents AS (
  SELECT request_id, symbol, 'chosen' AS role, metric FROM ok
  UNION ALL
  SELECT request_id, unnest(compare_symbols), 'compared', metric FROM ok
), stats AS (
  SELECT symbol, metric, avg(value) AS mean,
         printf('%.2f', avg(value)) || CASE WHEN metric IN ('roe', 'cet1') THEN '%' ELSE '' END AS label
  FROM curated_ratios GROUP BY symbol, metric
)
SELECT e.request_id, e.symbol, e.role, r.date, r.value, s.mean, s.label
FROM ents e JOIN curated_ratios r USING (symbol, metric) JOIN stats s USING (symbol, metric)
