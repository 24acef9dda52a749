-- Usable landed price rows: a real ISO date (optionally with a midnight
-- time) and a close that is neither NULL nor NaN; NaN measures become NULL.
SELECT source_file, loaded_at, line_no,
       upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1),
             '_monthly_stock_data\.csv$', ''), '^\s+|\s+$', '', 'g')) AS symbol,
       pd AS date, last_day(pd) AS month,
       CASE WHEN (NOT isfinite(open) AND NOT isinf(open)) THEN NULL ELSE open END AS open,
       CASE WHEN (NOT isfinite(high) AND NOT isinf(high)) THEN NULL ELSE high END AS high,
       CASE WHEN (NOT isfinite(low) AND NOT isinf(low)) THEN NULL ELSE low END AS low,
       close,
       CASE WHEN (NOT isfinite(adjusted_close) AND NOT isinf(adjusted_close)) THEN NULL ELSE adjusted_close END AS adjusted_close,
       CASE WHEN (NOT isfinite(volume) AND NOT isinf(volume)) THEN NULL ELSE volume END AS volume,
       CASE WHEN (NOT isfinite(dividend_amount) AND NOT isinf(dividend_amount)) THEN NULL ELSE dividend_amount END AS dividend_amount
FROM (
  SELECT *, CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'),
                                     '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00| 00:00:00)?$')
            THEN try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE END AS pd
  FROM quote_rows
) t
WHERE pd IS NOT NULL AND close IS NOT NULL AND NOT (NOT isfinite(close) AND NOT isinf(close))
