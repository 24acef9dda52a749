-- uses: curated_prices
-- Each symbol's curated row of its greatest month.
SELECT symbol, month, date, close, adjusted_close, loaded_at FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY month DESC) AS rn FROM curated_prices) t
WHERE rn = 1
