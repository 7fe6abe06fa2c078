SELECT *
FROM mart_campaign_conversion
JOIN valid_purchases USING (customer_id)
WHERE installments = 3 AND day BETWEEN start_date AND end_date
