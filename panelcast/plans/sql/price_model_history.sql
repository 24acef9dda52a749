-- uses: frame_long, decisions
-- Per symbol and month: transformed y (NULL kept) and transformed indicators
-- carried forward (0 before the first value).
WITH t AS (
  SELECT f.symbol, f.month,
         CASE d.transform WHEN 'log' THEN CASE WHEN f.value > 0 THEN ln(1 + f.value) END
                          WHEN 'sqrt' THEN CASE WHEN f.value >= 0 THEN sqrt(f.value) END
                          ELSE f.value END AS value,
         f.column_name
  FROM frame_long f JOIN decisions d USING (symbol, column_name)
), w AS (
  SELECT symbol, month,
         max(CASE WHEN column_name = 'adjusted_close' THEN value END) AS y,
         max(CASE WHEN column_name = 'cpi_value' THEN value END) AS cpi_value,
         max(CASE WHEN column_name = 'unemployment' THEN value END) AS unemployment,
         max(CASE WHEN column_name = 'retail' THEN value END) AS retail,
         max(CASE WHEN column_name = 'interest' THEN value END) AS interest,
         max(CASE WHEN column_name = 'gdp' THEN value END) AS gdp,
         max(CASE WHEN column_name = 'treasure_yield' THEN value END) AS treasure_yield,
         max(CASE WHEN column_name = 'durables' THEN value END) AS durables,
         max(CASE WHEN column_name = 'payroll' THEN value END) AS payroll
  FROM t GROUP BY symbol, month
)
SELECT symbol, month AS date, y,
       coalesce(last_value(cpi_value IGNORE NULLS) OVER o, 0) AS cpi_value,
       coalesce(last_value(unemployment IGNORE NULLS) OVER o, 0) AS unemployment,
       coalesce(last_value(retail IGNORE NULLS) OVER o, 0) AS retail,
       coalesce(last_value(interest IGNORE NULLS) OVER o, 0) AS interest,
       coalesce(last_value(gdp IGNORE NULLS) OVER o, 0) AS gdp,
       coalesce(last_value(treasure_yield IGNORE NULLS) OVER o, 0) AS treasure_yield,
       coalesce(last_value(durables IGNORE NULLS) OVER o, 0) AS durables,
       coalesce(last_value(payroll IGNORE NULLS) OVER o, 0) AS payroll
FROM w
WINDOW o AS (PARTITION BY symbol ORDER BY month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
