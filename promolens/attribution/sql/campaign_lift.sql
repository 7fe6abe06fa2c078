WITH changes AS (
    SELECT campaign_id, customer_id,
           sum(if(day BETWEEN start_date AND end_date, amount, 0)) / (end_date - start_date + 1)
               - sum(if(start_date - day BETWEEN 1 AND 21, amount, 0)) / 21 AS change
    FROM stg_campaigns
    SEMI JOIN mart_campaign_conversion USING (campaign_id)
    JOIN stg_customers ON end_date < DATE '2024-06-01'
    LEFT JOIN (SELECT * FROM valid_purchases WHERE installments = 3) USING (customer_id)
    GROUP BY campaign_id, customer_id, start_date, end_date
)
SELECT campaign_id, count(is_impacted) AS reached, count(*) - reached AS controls,
       avg(change) FILTER (is_impacted) AS reached_change, avg(change) FILTER (is_impacted IS NULL) AS control_change,
       reached_change - control_change AS lift,
       sqrt(var_samp(change) FILTER (is_impacted) / reached + var_samp(change) FILTER (is_impacted IS NULL) / controls)
           AS std_error
FROM changes
LEFT JOIN mart_campaign_conversion USING (campaign_id, customer_id)
GROUP BY campaign_id
