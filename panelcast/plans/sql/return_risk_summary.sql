-- uses: returns
SELECT symbol, count(ret) AS n, avg(ret) * 12 AS annual_return, stddev_pop(ret) * sqrt(12) AS annual_volatility,
       CASE WHEN stddev_pop(ret) * sqrt(12) <> 0 THEN avg(ret) * 12 / (stddev_pop(ret) * sqrt(12)) END AS risk_adjusted
FROM returns GROUP BY symbol
