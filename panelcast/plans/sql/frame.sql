-- uses: curated_prices, panel
-- Complete-month prices of listed entities beside their region's panel.
SELECT p.symbol, p.month, p.adjusted_close, x.cpi_value, x.unemployment, x.retail, x.interest,
       x.gdp, x.treasure_yield, x.durables, x.payroll
FROM curated_prices p
JOIN entities e ON e.symbol = p.symbol
JOIN panel x ON x.region_code = e.region_code AND x.month = p.month
WHERE p.date = last_day(p.date)
