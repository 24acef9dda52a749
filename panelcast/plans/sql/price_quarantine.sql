-- Unusable landed price rows, once per landed line, with the first reason.
SELECT DISTINCT source_file, loaded_at, line_no,
       upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1),
             '_monthly_stock_data\.csv$', ''), '^\s+|\s+$', '', 'g')) AS symbol,
       date AS date_text,
       CASE WHEN pd IS NULL THEN 'bad_date' ELSE 'missing_close' END AS reason
FROM (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'),
                                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00| 00:00:00)?$')
            THEN try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE END AS pd
  FROM quote_rows
) t
WHERE pd IS NULL OR close IS NULL OR (NOT isfinite(close) AND NOT isinf(close))
