SELECT feed, max(moment) FILTER (moment <= TIMESTAMP '2024-06-01') AS latest_at,
       date_sub('second', latest_at, TIMESTAMP '2024-06-01') AS age_seconds,
       count(*) FILTER (moment > TIMESTAMP '2024-06-01') AS future_rows,
       if(age_seconds <= 86400, 'fresh', 'stale') AS status
FROM raw_cells
LEFT JOIN readable_times USING (text)
WHERE column_name IN ('created_at', 'event_date', 'transaction_date')
GROUP BY feed
