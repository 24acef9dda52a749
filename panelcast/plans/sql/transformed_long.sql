-- uses: frame_long, decisions
SELECT l.symbol, l.month, l.column_name, d.transform,
       coalesce(CASE d.transform WHEN 'log' THEN CASE WHEN l.value > 0 THEN ln(1 + l.value) END
                                 WHEN 'sqrt' THEN CASE WHEN l.value >= 0 THEN sqrt(l.value) END
                                 ELSE l.value END, 0) AS value
FROM frame_long l JOIN decisions d ON d.symbol = l.symbol AND d.column_name = l.column_name
