-- uses: curated_indicators
-- GDP series interpolated to every month end between its first and last
-- month, by month position, rounded half-even to 2 decimals.
SELECT series_code, region_code, month,
       round_even(CASE WHEN value IS NOT NULL THEN value
                       WHEN nv IS NOT NULL AND pv IS NOT NULL
                       THEN pv + (nv - pv) * (mi - pp) / (np - pp)
                       ELSE pv END * 100, 0) / 100 AS value,
       value IS NOT NULL AS observed
FROM (
  SELECT sp.*, k.value,
         year(sp.month) * 12 + month(sp.month) - 1 AS mi,
         last_value(k.value IGNORE NULLS) OVER w_prev AS pv,
         last_value(CASE WHEN k.value IS NOT NULL THEN year(sp.month) * 12 + month(sp.month) - 1 END IGNORE NULLS) OVER w_prev AS pp,
         first_value(k.value IGNORE NULLS) OVER w_next AS nv,
         first_value(CASE WHEN k.value IS NOT NULL THEN year(sp.month) * 12 + month(sp.month) - 1 END IGNORE NULLS) OVER w_next AS np
  FROM (
    SELECT series_code, region_code, last_day(first_m + to_months(i::INT)) AS month
    FROM (SELECT series_code, any_value(region_code) AS region_code, min(month) AS first_m,
                 (year(max(month)) * 12 + month(max(month))) - (year(min(month)) * 12 + month(min(month))) AS span
          FROM curated_indicators WHERE indicator = 'gdp' GROUP BY series_code) b,
         range(0, span + 1) r(i)
  ) sp
  LEFT JOIN (SELECT series_code, month, value FROM curated_indicators
             WHERE indicator = 'gdp' AND value IS NOT NULL) k
    ON k.series_code = sp.series_code AND k.month = sp.month
  WINDOW w_prev AS (PARTITION BY sp.series_code ORDER BY sp.month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
         w_next AS (PARTITION BY sp.series_code ORDER BY sp.month ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING)
) t
