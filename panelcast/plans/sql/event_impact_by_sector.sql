-- uses: event_returns
SELECT coalesce(e.sector, 'unknown') AS sector, w.event_id, w.label, count(DISTINCT w.symbol) AS n_symbols,
       avg(w.mean_return) AS avg_mean_return, min(w.mean_return) AS min_mean_return,
       max(w.mean_return) AS max_mean_return
FROM event_returns w LEFT JOIN entities e ON e.symbol = w.symbol
WHERE w.n > 0
GROUP BY ALL
