-- Per symbol: downloads, distinct landed rows and unusable or contradictory rows.
WITH rows AS (
  SELECT DISTINCT ON (source_file, loaded_at, line_no) *,
         upper(regexp_replace(regexp_replace(regexp_extract(source_file, '([^/]*)$', 1),
               '_monthly_stock_data\.csv$', ''), '^\s+|\s+$', '', 'g')) AS symbol,
         CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'),
                                  '^[0-9]{4}-[0-9]{2}-[0-9]{2}(T00:00:00| 00:00:00)?$')
              THEN try_strptime(substr(regexp_replace(date, '^\s+|\s+$', '', 'g'), 1, 10), '%Y-%m-%d')::DATE END AS pd
  FROM quote_rows
)
SELECT symbol, count(DISTINCT (source_file, loaded_at)) AS downloads, count(*) AS rows,
       count(*) FILTER (WHERE pd IS NULL) AS bad_dates,
       count(*) FILTER (WHERE close IS NULL OR (NOT isfinite(close) AND NOT isinf(close))) AS missing_close,
       count(*) FILTER (WHERE open IS NULL OR high IS NULL OR low IS NULL) AS missing_ohlc,
       count(*) FILTER (WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
                          AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
                          AND (high < low OR close > high OR close < low)) AS inconsistent,
       count(*) FILTER (WHERE close <= 0) AS non_positive_close
FROM rows GROUP BY symbol
