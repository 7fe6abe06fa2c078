SELECT customer_id, customer_status, risk_segment, income_range, gender, region, city,
       created_at AS customer_created_at, birth_date,
       2024 - year(birth_date) AS age_years,
       (SELECT count(*) FROM stg_cards card WHERE card.customer_id = holder.customer_id) AS num_cards,
       is_future_created
FROM stg_customers holder
