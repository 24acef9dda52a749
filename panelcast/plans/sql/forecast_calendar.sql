-- uses: validated_requests, frame, ratio_frame
WITH ends AS (
  SELECT symbol, 'price' AS target, max(month) AS last FROM frame WHERE adjusted_close IS NOT NULL GROUP BY symbol
  UNION ALL
  SELECT symbol, CASE metric WHEN 'pe' THEN 'pe_ratio' ELSE 'roe' END, max(date) FROM ratio_frame GROUP BY symbol, metric
)
SELECT v.request_id, i::INT AS step,
       last_day(date_trunc('month', e.last) + to_months((v.step_months * i)::INT))::DATE AS date
FROM validated_requests v JOIN ends e USING (symbol, target), range(1, v.horizon + 1) r(i)
WHERE v.status = 'ok'
