-- uses: panel
WITH long AS (
  SELECT region_code, month, col, v FROM panel
  UNPIVOT INCLUDE NULLS (v FOR col IN (cpi_value, unemployment, retail, interest, gdp, treasure_yield, durables, payroll))
), names AS (SELECT DISTINCT col FROM long), regions AS (SELECT DISTINCT region_code FROM panel),
pairs AS (
  SELECT r.region_code, a.col AS col_a, b.col AS col_b FROM regions r, names a, names b WHERE a.col < b.col
), stats AS (
  SELECT x.region_code, x.col AS col_a, y.col AS col_b, count(*) AS n,
         covar_pop(x.v, y.v) AS c, var_pop(x.v) AS va, var_pop(y.v) AS vb
  FROM long x JOIN long y ON x.region_code = y.region_code AND x.month = y.month AND x.col < y.col
  WHERE x.v IS NOT NULL AND y.v IS NOT NULL
  GROUP BY ALL
)
SELECT p.region_code, p.col_a, p.col_b, coalesce(s.n, 0) AS n,
       CASE WHEN s.n >= 2 AND s.va > 0 AND s.vb > 0 THEN greatest(-1.0::DOUBLE, least(1.0::DOUBLE, s.c / sqrt(s.va * s.vb))) END AS corr
FROM pairs p LEFT JOIN stats s USING (region_code, col_a, col_b)
