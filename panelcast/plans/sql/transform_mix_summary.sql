-- uses: decisions
SELECT column_name, transform, count(DISTINCT symbol) AS n_symbols, avg(skewness) AS mean_skewness,
       min(skewness) AS min_skewness, max(skewness) AS max_skewness
FROM decisions GROUP BY column_name, transform
