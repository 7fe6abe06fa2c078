SELECT campaign_id, coalesce(sum(amount), 0) AS claimed_amount,
       coalesce(sum(amount) FILTER (claimants = 1), 0) AS exclusive_amount,
       coalesce(sum(1 / claimants), 0) AS credited_purchases, coalesce(sum(amount / claimants), 0) AS credited_amount
FROM campaign_metrics
LEFT JOIN (
    SELECT campaign_id, amount, count(*) OVER (PARTITION BY transaction_id) AS claimants FROM qualifying_purchases
) USING (campaign_id)
GROUP BY campaign_id
