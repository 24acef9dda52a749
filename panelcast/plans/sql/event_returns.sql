-- uses: returns
SELECT r.symbol, e.event_id, e.label, count(*) AS months, count(r.ret) AS n, avg(r.ret) AS mean_return,
       CASE WHEN count(r.ret) > 0 THEN product(1 + r.ret) - 1 END AS cumulative_return
FROM returns r JOIN market_events e
  ON e.start_date <= r.month AND (e.end_date IS NULL OR r.month <= e.end_date)
GROUP BY r.symbol, e.event_id, e.label
