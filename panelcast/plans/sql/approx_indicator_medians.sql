-- uses: curated_indicators
-- Lower median (rank ceil(n / 2)) per indicator and month; exact, which the
-- sketch matches for groups of up to 50 values.
SELECT indicator, month, n, value AS median FROM (
  SELECT indicator, month, value, count(*) OVER g AS n,
         row_number() OVER (PARTITION BY indicator, month ORDER BY value) AS r
  FROM curated_indicators WHERE value IS NOT NULL
  WINDOW g AS (PARTITION BY indicator, month)
) t WHERE r = CAST(ceil(n / 2.0) AS BIGINT)
