-- uses: curated_ratios
SELECT symbol, metric, count(*) AS n,
       count(*) FILTER (WHERE NOT (date = last_day(date) AND month(date) % 3 = 0)) AS off_quarter,
       max(CASE WHEN NOT (date = last_day(date) AND month(date) % 3 = 0)
                THEN date_diff('day', date, last_day(date_trunc('quarter', date) + INTERVAL 2 MONTH)::DATE) END)::INT AS nearest_gap_days
FROM curated_ratios GROUP BY symbol, metric
