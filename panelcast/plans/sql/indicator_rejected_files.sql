-- uses: indicator_lines
SELECT source_file, loaded_at, any_value(series_code) AS series_code,
       count(DISTINCT line_no) AS lines,
       count(DISTINCT CASE WHEN bad THEN line_no END) AS bad_lines
FROM indicator_lines WHERE parse_mode = 'strict'
GROUP BY source_file, loaded_at
HAVING count(DISTINCT CASE WHEN bad THEN line_no END) > 0
