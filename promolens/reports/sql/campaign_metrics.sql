SELECT campaign_id, count(*) AS reached, count(*) FILTER (has_interacted) AS interacted,
       count(*) FILTER (is_converted) AS converted,
       round(10000 * converted / reached) / 100 AS conversion_pct,
       sum(m.purchase_amount) AS purchase_amount,
       round(sum(m.purchase_amount) / nullif(sum(purchase_count), 0)) AS average_purchase
FROM mart_campaign_conversion m
GROUP BY campaign_id
