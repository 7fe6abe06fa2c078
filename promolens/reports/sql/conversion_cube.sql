SELECT campaign_id, grouping(risk_segment, income_range, region, age_decade)::INT AS rolled_up,
       risk_segment, income_range, region, age_decade,
       count(*) AS reached, count(*) FILTER (has_interacted) AS interacted, count(*) FILTER (is_converted) AS converted,
       sum(purchase_amount) AS purchase_amount
FROM mart_campaign_conversion
JOIN (SELECT *, (floor(age_years / 10) * 10)::INT AS age_decade FROM dim_customer) USING (customer_id)
GROUP BY campaign_id, CUBE (risk_segment, income_range, region, age_decade)
