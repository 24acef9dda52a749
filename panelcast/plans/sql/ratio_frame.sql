-- uses: ratio_transform, quarterly_means
SELECT r.symbol, r.metric, r.date, r.value AS target, q.cpi_value, q.unemployment, q.retail, q.interest,
       q.gdp, q.treasure_yield, q.durables, q.payroll
FROM ratio_transform r JOIN quarterly_means q ON q.symbol = r.symbol AND q.quarter_end = r.date
WHERE r.value IS NOT NULL AND q.cpi_value IS NOT NULL AND q.unemployment IS NOT NULL AND q.retail IS NOT NULL
  AND q.interest IS NOT NULL AND q.gdp IS NOT NULL AND q.treasure_yield IS NOT NULL
  AND q.durables IS NOT NULL AND q.payroll IS NOT NULL
