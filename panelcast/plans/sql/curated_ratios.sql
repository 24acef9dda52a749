-- First-sheet workbook rows, one per (symbol, metric, date): latest download, smaller row.
SELECT symbol, metric, date, value, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol, metric, date ORDER BY loaded_at DESC, row_no ASC) AS rn
  FROM (
    SELECT upper(regexp_replace(split_part(fname, '_', 1), '^\s+|\s+$', '', 'g')) AS symbol,
           CASE lower(regexp_extract(fname, '^[^_]*_(.*)\.xlsx$', 1))
             WHEN 'pe ratio' THEN 'pe' WHEN 'roe' THEN 'roe' WHEN 'cet1 ratio' THEN 'cet1' END AS metric,
           CASE WHEN regexp_matches(td, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( 00:00:00)?$')
                THEN try_strptime(substr(td, 1, 10), '%Y-%m-%d')::DATE END AS date,
           value, loaded_at, row_no
    FROM (SELECT *, regexp_extract(source_file, '([^/]*)$', 1) AS fname,
                 regexp_replace(date, '^\s+|\s+$', '', 'g') AS td
          FROM ratio_obs WHERE sheet_index = 0) r
  ) p
  WHERE metric IS NOT NULL AND date IS NOT NULL AND value IS NOT NULL
) t WHERE rn = 1
