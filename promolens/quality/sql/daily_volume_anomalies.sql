WITH days AS (
    SELECT day, count(transaction_id) AS row_count
    FROM (
        SELECT unnest(range(min(transaction_day), DATE '2024-06-01', INTERVAL 1 DAY))::DATE AS day
        FROM fact_transaction
    )
    LEFT JOIN fact_transaction ON transaction_day = day
    GROUP BY day
)
SELECT today.day, today.row_count, if(count(earlier.day) = 4, median(earlier.row_count), NULL) AS baseline,
       CASE WHEN today.row_count * 2 < baseline THEN 'low'
            WHEN today.row_count > 2 * baseline THEN 'high'
            WHEN baseline IS NOT NULL THEN 'normal'
            ELSE 'no_baseline' END AS status
FROM (SELECT *, day - unnest([7, 14, 21, 28]) AS compared_day FROM days) today
LEFT JOIN days earlier ON earlier.day = compared_day
GROUP BY today.day, today.row_count
