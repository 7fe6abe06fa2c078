SELECT nullif(trim(COLUMNS('_id$')), ''),
       t.moment AS event_date,
       lower(trim(COLUMNS(['event_type', 'channel'])))
FROM raw_campaign_events r
LEFT JOIN readable_times t ON t.text = r.event_date
