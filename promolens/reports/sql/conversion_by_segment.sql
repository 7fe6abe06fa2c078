SELECT risk_segment, count(*) AS reached, count(*) FILTER (is_converted) AS converted,
       round(10000 * converted / reached) / 100 AS conversion_pct
FROM stg_customers
JOIN mart_campaign_conversion USING (customer_id)
WHERE campaign_id = 'PR2404A'
GROUP BY risk_segment
