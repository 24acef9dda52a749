-- Landed indicator lines of catalog series with parsed date and value.
SELECT o.source_file, o.loaded_at, o.line_no, s.series_code, s.region_code, s.indicator,
       s.frequency, s.parse_mode, pd AS date,
       CASE WHEN regexp_matches(tv, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$') THEN tv::DOUBLE END AS value,
       (pd IS NULL OR NOT coalesce(regexp_matches(tv, '^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$'), false)) AS bad
FROM (
  SELECT *, regexp_replace(value, '^\s+|\s+$', '', 'g') AS tv,
         CASE WHEN regexp_matches(regexp_replace(date, '^\s+|\s+$', '', 'g'), '^[0-9]{4}-[0-9]{2}-[0-9]{2}$')
              THEN try_strptime(regexp_replace(date, '^\s+|\s+$', '', 'g'), '%Y-%m-%d')::DATE END AS pd
  FROM indicator_obs
) o JOIN indicator_series s ON s.file_name = o.source_file
