-- uses: curated_prices
SELECT symbol, month, adjusted_close,
       CASE WHEN prev <> 0 THEN adjusted_close / prev - 1 END AS ret,
       ((year(month) * 12 + month(month)) - (year(prev_m) * 12 + month(prev_m)))::INT AS gap_months
FROM (SELECT symbol, month, adjusted_close,
             lag(adjusted_close) OVER (PARTITION BY symbol ORDER BY month) AS prev,
             lag(month) OVER (PARTITION BY symbol ORDER BY month) AS prev_m
      FROM curated_prices) t
