-- uses: curated_indicators
WITH s AS (
  SELECT series_code, min(month) AS first_month, max(month) AS last_month, count(*) AS n_rows,
         count(*) FILTER (WHERE value IS NULL) AS n_null_values
  FROM curated_indicators GROUP BY series_code
), q AS (
  SELECT c.series_code,
         count(*) FILTER (WHERE ((year(c.month) * 12 + month(c.month)) - (year(s.first_month) * 12 + month(s.first_month))) % 3 = 0) AS on_q
  FROM curated_indicators c JOIN s USING (series_code) GROUP BY c.series_code
)
SELECT i.series_code, i.region_code, i.indicator, s.first_month, s.last_month,
       coalesce(s.n_rows, 0) AS n_rows, coalesce(s.n_null_values, 0) AS n_null_values,
       CASE WHEN i.frequency = 'quarterly'
            THEN ((year(s.last_month) * 12 + month(s.last_month)) - (year(s.first_month) * 12 + month(s.first_month))) // 3 + 1 - q.on_q
            ELSE ((year(s.last_month) * 12 + month(s.last_month)) - (year(s.first_month) * 12 + month(s.first_month))) + 1 - s.n_rows END AS missing_periods
FROM indicator_series i LEFT JOIN s USING (series_code) LEFT JOIN q USING (series_code)
