-- uses: curated_ratios
SELECT symbol, metric, count(*) AS n, min(date) AS first_date, max(date) AS last_date, avg(value) AS mean,
       printf('%.2f', avg(value)) || CASE WHEN metric IN ('roe', 'cet1') THEN '%' ELSE '' END AS label
FROM curated_ratios GROUP BY symbol, metric
