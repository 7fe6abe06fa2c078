SELECT coalesce(a.campaign_id, b.campaign_id) AS campaign_id, coalesce(a.customer_id, b.customer_id) AS customer_id,
       CASE WHEN a.is_impacted AND b.is_impacted THEN 'updated' WHEN a.is_impacted THEN 'deleted' ELSE 'inserted' END
           AS change,
       a.has_interacted AS old_has_interacted, b.has_interacted AS new_has_interacted,
       a.is_converted AS old_is_converted, b.is_converted AS new_is_converted,
       a.purchase_amount AS old_purchase_amount, b.purchase_amount AS new_purchase_amount
FROM mart_campaign_conversion a
FULL JOIN merged_mart_campaign_conversion b ON a.campaign_id = b.campaign_id AND a.customer_id = b.customer_id
WHERE a IS DISTINCT FROM b
