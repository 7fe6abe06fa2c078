SELECT coalesce(max(reached), 0) AS reached, max(COLUMNS(['interacted', 'converted', 'conversion_pct']))
FROM campaign_metrics
WHERE campaign_id = 'PR2404A'
