-- uses: curated_ratios
-- P/E and ROE transformed by their skewness where the entity allows it.
SELECT symbol, metric, date, skewness, transform,
       coalesce(CASE transform WHEN 'log' THEN CASE WHEN value > 0 THEN ln(1 + value) END
                               WHEN 'sqrt' THEN CASE WHEN value >= 0 THEN sqrt(value) END
                               ELSE value END, 0) AS value
FROM (
  SELECT *, CASE WHEN coalesce(en, false) THEN
                 CASE WHEN skewness > 1 THEN 'log' WHEN skewness > 0.5 THEN 'sqrt' ELSE 'none' END
            ELSE 'none' END AS transform
  FROM (
    SELECT r.symbol, r.metric, r.date, r.value, e.transform_ratios AS en,
           CASE WHEN avg(d * d) OVER w > 0 THEN avg(d * d * d) OVER w / pow(avg(d * d) OVER w, 1.5) END AS skewness
    FROM (SELECT *, value - avg(value) OVER (PARTITION BY symbol, metric) AS d
          FROM curated_ratios WHERE metric IN ('pe', 'roe')) r
    LEFT JOIN entities e ON e.symbol = r.symbol
    WINDOW w AS (PARTITION BY r.symbol, r.metric)
  ) s
) t
