-- uses: transformed_long
-- Transformed indicators averaged per calendar quarter, empty quarters as NULL rows.
WITH wide AS (
  SELECT symbol, last_day(date_trunc('quarter', month) + INTERVAL 2 MONTH)::DATE AS quarter_end,
         avg(CASE WHEN column_name = 'cpi_value' THEN value END) AS cpi_value,
         avg(CASE WHEN column_name = 'unemployment' THEN value END) AS unemployment,
         avg(CASE WHEN column_name = 'retail' THEN value END) AS retail,
         avg(CASE WHEN column_name = 'interest' THEN value END) AS interest,
         avg(CASE WHEN column_name = 'gdp' THEN value END) AS gdp,
         avg(CASE WHEN column_name = 'treasure_yield' THEN value END) AS treasure_yield,
         avg(CASE WHEN column_name = 'durables' THEN value END) AS durables,
         avg(CASE WHEN column_name = 'payroll' THEN value END) AS payroll
  FROM transformed_long WHERE column_name <> 'adjusted_close' GROUP BY ALL
), spine AS (
  SELECT symbol, last_day(first_q + to_months((3 * i)::INT))::DATE AS quarter_end
  FROM (SELECT symbol, min(quarter_end) AS first_q,
               ((year(max(quarter_end)) * 12 + month(max(quarter_end))) - (year(min(quarter_end)) * 12 + month(min(quarter_end)))) // 3 AS nq
        FROM wide GROUP BY symbol) b, range(0, nq + 1) r(i)
)
SELECT s.symbol, s.quarter_end, w.cpi_value, w.unemployment, w.retail, w.interest, w.gdp,
       w.treasure_yield, w.durables, w.payroll
FROM spine s LEFT JOIN wide w USING (symbol, quarter_end)
