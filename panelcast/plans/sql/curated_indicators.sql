-- uses: accepted_indicator_rows
SELECT series_code, region_code, indicator, month, value, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY series_code, month
                                   ORDER BY loaded_at DESC, date DESC, line_no ASC) AS rn
      FROM accepted_indicator_rows) t
WHERE rn = 1
