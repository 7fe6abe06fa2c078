SELECT a.campaign_id AS campaign_a, b.campaign_id AS campaign_b, count(*) AS shared,
       count(*) FILTER (a.is_converted AND b.is_converted) AS converted_in_both,
       count(*) / (SELECT count(DISTINCT customer_id) FROM mart_campaign_conversion
                   WHERE campaign_id IN (a.campaign_id, b.campaign_id)) AS jaccard,
       max(greatest(0, 1 + least(a.end_date, b.end_date) - greatest(a.start_date, b.start_date)))::INT AS shared_days
FROM mart_campaign_conversion a
JOIN mart_campaign_conversion b ON a.customer_id = b.customer_id AND a.campaign_id < b.campaign_id
GROUP BY a.campaign_id, b.campaign_id
