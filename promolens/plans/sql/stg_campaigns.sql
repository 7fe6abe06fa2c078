SELECT DISTINCT ON (campaign_id) *, (start_date <= end_date) IS TRUE AS is_valid_date_range
FROM (
    SELECT trim(COLUMNS(['campaign_id', 'campaign_name'])),
           opens.moment::DATE AS start_date,
           closes.moment::DATE AS end_date,
           lower(trim(COLUMNS(['campaign_type', 'target_product'])))
    FROM raw_campaigns r
    LEFT JOIN readable_times opens ON opens.text = r.start_date
    LEFT JOIN readable_times closes ON closes.text = r.end_date
)
WHERE campaign_id <> ''
ORDER BY start_date, campaign_name, end_date, campaign_type, target_product
