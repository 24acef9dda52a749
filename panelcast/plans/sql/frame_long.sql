-- uses: frame
SELECT symbol, month, column_name, value FROM frame
UNPIVOT INCLUDE NULLS (value FOR column_name IN (adjusted_close, cpi_value, unemployment, retail,
                                                 interest, gdp, treasure_yield, durables, payroll))
