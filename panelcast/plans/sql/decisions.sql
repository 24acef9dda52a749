-- uses: frame_long
-- Population skewness m3 / m2^1.5 of each symbol's non-null values per column.
SELECT symbol, column_name, n, skewness,
       CASE WHEN skewness > 1 THEN 'log' WHEN skewness > 0.5 THEN 'sqrt' ELSE 'none' END AS transform
FROM (
  SELECT symbol, column_name, count(value) AS n,
         CASE WHEN avg(d * d) > 0 THEN avg(d * d * d) / pow(avg(d * d), 1.5) END AS skewness
  FROM (SELECT *, value - avg(value) OVER (PARTITION BY symbol, column_name) AS d FROM frame_long) t
  GROUP BY symbol, column_name
) s
