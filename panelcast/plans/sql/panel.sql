-- uses: curated_indicators, gdp_monthly
-- Per region, one row per month of its CPI series; the other indicators
-- beside it, GDP interpolated to months.
SELECT c.region_code, c.month,
       c.value AS cpi_value,
       max(CASE WHEN o.indicator = 'unemployment' THEN o.value END) AS unemployment,
       max(CASE WHEN o.indicator = 'retail' THEN o.value END) AS retail,
       max(CASE WHEN o.indicator = 'interest' THEN o.value END) AS interest,
       any_value(g.value) AS gdp,
       max(CASE WHEN o.indicator = 'treasure_yield' THEN o.value END) AS treasure_yield,
       max(CASE WHEN o.indicator = 'durables' THEN o.value END) AS durables,
       max(CASE WHEN o.indicator = 'payroll' THEN o.value END) AS payroll
FROM (SELECT region_code, month, value FROM curated_indicators WHERE indicator = 'cpi_value') c
LEFT JOIN curated_indicators o
  ON o.region_code = c.region_code AND o.month = c.month AND o.indicator NOT IN ('cpi_value', 'gdp')
LEFT JOIN gdp_monthly g ON g.region_code = c.region_code AND g.month = c.month
GROUP BY c.region_code, c.month, c.value
