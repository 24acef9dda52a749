-- One row per landed download: lines, rows, copies and date range.
SELECT kind, source_file, loaded_at, count(*) AS lines, sum(c)::BIGINT AS landed_rows, max(c) AS copies,
       min(d) AS first_date, max(d) AS last_date
FROM (
  SELECT kind, source_file, loaded_at, line_key, count(*) AS c,
         min(CASE WHEN regexp_matches(td, '^[0-9]{4}-[0-9]{2}-[0-9]{2}')
                  THEN try_strptime(substr(td, 1, 10), '%Y-%m-%d')::DATE END) AS d
  FROM (
    SELECT 'price' AS kind, source_file, loaded_at, line_no::VARCHAR AS line_key,
           regexp_replace(date, '^\s+|\s+$', '', 'g') AS td FROM quote_rows
    UNION ALL
    SELECT 'indicator', source_file, loaded_at, line_no::VARCHAR,
           regexp_replace(date, '^\s+|\s+$', '', 'g') FROM indicator_obs
    UNION ALL
    SELECT 'ratio', source_file, loaded_at, sheet_index::VARCHAR || ':' || row_no::VARCHAR,
           regexp_replace(date, '^\s+|\s+$', '', 'g') FROM ratio_obs
  ) u
  GROUP BY kind, source_file, loaded_at, line_key
) l
GROUP BY kind, source_file, loaded_at
