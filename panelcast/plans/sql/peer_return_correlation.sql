-- uses: returns
SELECT ea.region_code, a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS n,
       CASE WHEN var_pop(a.ret) > 0 AND var_pop(b.ret) > 0 THEN corr(a.ret, b.ret) END AS corr
FROM returns a
JOIN entities ea ON ea.symbol = a.symbol
JOIN entities eb ON eb.region_code = ea.region_code
JOIN returns b ON b.symbol = eb.symbol AND b.month = a.month
WHERE a.symbol < b.symbol AND a.ret IS NOT NULL AND b.ret IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 12
