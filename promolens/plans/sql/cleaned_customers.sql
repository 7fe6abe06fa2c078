SELECT nullif(trim(r.customer_id), '') AS customer_id,
       created.moment AS created_at,
       born.moment::DATE AS birth_date,
       coalesce(list_intersect([upper(trim(r.gender))], ['M', 'F'])[1], 'U') AS gender,
       trim(r.region) AS region,
       trim(r.city) AS city,
       coalesce(list_intersect([lower(trim(r.customer_status))], ['active', 'inactive', 'blocked'])[1], 'unknown')
           AS customer_status,
       coalesce(list_intersect([lower(trim(r.risk_segment))], ['low', 'medium', 'high'])[1], 'unknown') AS risk_segment,
       if(trim(r.income_range) <> '', trim(r.income_range), 'unknown') AS income_range
FROM raw_customers r
LEFT JOIN readable_times created ON created.text = r.created_at
LEFT JOIN readable_times born ON born.text = r.birth_date
