SELECT campaign_id, customer_id, is_converted,
       count(*) FILTER (start_date - day BETWEEN 1 AND 21) AS pre_count,
       sum(if(start_date - day BETWEEN 1 AND 21, amount, 0)) AS pre_amount,
       count(*) FILTER (day BETWEEN start_date AND end_date) AS during_count,
       sum(if(day BETWEEN start_date AND end_date, amount, 0)) AS during_amount,
       count(*) FILTER (day - end_date BETWEEN 1 AND 21) AS post_count,
       sum(if(day - end_date BETWEEN 1 AND 21, amount, 0)) AS post_amount
FROM mart_campaign_conversion
LEFT JOIN valid_purchases USING (customer_id)
GROUP BY ALL
