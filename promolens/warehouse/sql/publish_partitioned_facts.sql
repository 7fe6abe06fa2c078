SELECT 'fact_transaction' AS table_name, transaction_day AS day, count(*) AS row_count,
       count(DISTINCT customer_id) AS customers, sum(amount) AS amount_total
FROM fact_transaction GROUP BY ALL
UNION ALL
SELECT 'fact_campaign_event', event_day, count(*), count(DISTINCT customer_id), NULL
FROM fact_campaign_event GROUP BY ALL
