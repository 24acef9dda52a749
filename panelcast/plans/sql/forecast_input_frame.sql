-- uses: validated_requests, price_model_history, forecast_calendar
WITH ok AS (SELECT request_id, symbol FROM validated_requests WHERE status = 'ok' AND target = 'price'),
last AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) AS rn FROM price_model_history) t
  WHERE rn = 1
)
SELECT ok.request_id, ok.symbol, h.date, false AS is_future, h.y, h.cpi_value, h.unemployment, h.retail,
       h.interest, h.gdp, h.treasure_yield, h.durables, h.payroll
FROM ok JOIN price_model_history h USING (symbol)
UNION ALL
SELECT ok.request_id, ok.symbol, c.date, true, NULL::DOUBLE, l.cpi_value, l.unemployment, l.retail,
       l.interest, l.gdp, l.treasure_yield, l.durables, l.payroll
FROM ok JOIN forecast_calendar c USING (request_id) JOIN last l USING (symbol)
