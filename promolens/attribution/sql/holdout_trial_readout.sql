WITH members AS (
    SELECT campaign_id, arm,
           EXISTS (FROM mart_campaign_conversion m
                   WHERE m.campaign_id = a.campaign_id AND m.customer_id = a.customer_id) AS sent,
           EXISTS (FROM valid_purchases p
                   WHERE p.customer_id = a.customer_id AND installments = 3
                     AND day BETWEEN c.start_date AND c.end_date) AS bought
    FROM campaign_trial_arms a
    JOIN stg_campaigns c USING (campaign_id)
    JOIN stg_customers USING (customer_id)
    WHERE arm IN ('target', 'holdout') AND is_valid_date_range
)
SELECT campaign_id,
       count(*) FILTER (arm = 'target') AS targets,
       count(*) FILTER (arm = 'holdout') AS holdouts,
       count(*) FILTER (arm = 'target' AND NOT sent) AS missed_targets,
       count(*) FILTER (arm = 'holdout' AND sent) AS leaked_holdouts,
       count(*) FILTER (arm = 'target' AND bought) / nullif(targets, 0) AS target_rate,
       count(*) FILTER (arm = 'holdout' AND bought) / nullif(holdouts, 0) AS holdout_rate,
       targets * (target_rate - holdout_rate) AS extra_buyers,
       targets * sqrt(target_rate * (1 - target_rate) / targets + holdout_rate * (1 - holdout_rate) / holdouts)
           AS extra_buyers_error
FROM members
GROUP BY campaign_id
