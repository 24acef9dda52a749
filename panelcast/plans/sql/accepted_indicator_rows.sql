-- uses: indicator_lines
-- Rows of accepted downloads: strict downloads with a bad line are dropped
-- whole; lenient rows with a bad date are dropped.
SELECT *, last_day(date) AS month
FROM (SELECT *, max(bad::INT) OVER (PARTITION BY source_file, loaded_at) AS any_bad FROM indicator_lines) t
WHERE (parse_mode <> 'strict' OR any_bad = 0) AND date IS NOT NULL
