-- uses: curated_indicators
SELECT series_code, region_code, indicator, month, value FROM (
  SELECT *, row_number() OVER (PARTITION BY series_code ORDER BY month DESC) AS rn
  FROM curated_indicators WHERE value IS NOT NULL) t WHERE rn = 1
