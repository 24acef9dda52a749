-- Downloads, landed rows and distinct rows per load day and file kind.
SELECT CAST(loaded_at AS DATE) AS day, kind, count(DISTINCT (source_file, loaded_at)) AS downloads,
       count(*) AS rows, count(DISTINCT (source_file, loaded_at, line_key)) AS distinct_rows
FROM (
  SELECT 'price' AS kind, source_file, loaded_at, line_no::VARCHAR AS line_key FROM quote_rows
  UNION ALL
  SELECT 'indicator', source_file, loaded_at, line_no::VARCHAR FROM indicator_obs
  UNION ALL
  SELECT 'ratio', source_file, loaded_at, sheet_index::VARCHAR || ':' || row_no::VARCHAR FROM ratio_obs
) u
GROUP BY ALL
