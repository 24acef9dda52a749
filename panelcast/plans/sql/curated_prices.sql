-- uses: good_price_rows
-- One row per (symbol, month): latest download, later date, smaller line.
SELECT symbol, month, date, open, high, low, close, adjusted_close, volume, dividend_amount, loaded_at
FROM (SELECT *, row_number() OVER (PARTITION BY symbol, month
                                   ORDER BY loaded_at DESC, date DESC, line_no ASC) AS rn
      FROM good_price_rows) t
WHERE rn = 1
