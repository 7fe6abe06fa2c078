WITH members AS (
    SELECT * FROM mart_campaign_conversion JOIN stg_customers USING (customer_id) WHERE campaign_id = 'PR2404B'
), spend AS (
    SELECT * FROM qualifying_purchases WHERE campaign_id = 'PR2404B'
), lines AS (
    SELECT 'campaign_summary' AS report, NULL AS label, 0::DOUBLE AS merit,
           ['reached', 'interacted', 'converted', 'conversion_pct'] AS measures,
           [count(*), count_if(has_interacted), count_if(is_converted),
            round(10000 * count_if(is_converted) / count(*)) / 100]::DOUBLE[] AS figures
    FROM members
    UNION ALL
    SELECT 'conversion_by_segment', risk_segment, round(10000 * count_if(is_converted) / count(*)) / 100 AS pct,
           ['reached', 'converted', 'conversion_pct'], [count(*), count_if(is_converted), pct]
    FROM members GROUP BY risk_segment
    UNION ALL
    SELECT 'top_merchants', merchant_id, sum(amount), ['purchase_count', 'purchase_amount', 'average_purchase'],
           [count(*), sum(amount), round(sum(amount) / count(*))]
    FROM spend WHERE merchant_exists GROUP BY merchant_id
    UNION ALL
    SELECT 'converted_spend', NULL, 0, ['converted', 'purchase_count', 'purchase_amount', 'average_purchase'],
           [count(DISTINCT customer_id), nullif(count(*), 0), sum(amount), round(sum(amount) / count(*))]
    FROM spend
    UNION ALL
    SELECT 'funnel_by_channel', channel, count(*), ['reached', 'interacted', 'converted'],
           [count(*), count_if(has_interacted), count_if(is_converted)]
    FROM (SELECT DISTINCT campaign_id, customer_id, channel FROM stg_campaign_events WHERE event_type = 'sent')
    NATURAL JOIN members GROUP BY channel
)
SELECT report, position, label, unnest(measures) AS measure, unnest(figures) AS value
FROM (SELECT *, row_number() OVER (PARTITION BY report ORDER BY merit DESC, label)::INT AS position FROM lines)
WHERE report <> 'top_merchants' OR position <= 10
