SELECT column_name, spelling,
       first(spelling) OVER (PARTITION BY column_name, lower(strip_accents(spelling)) ORDER BY count(*) DESC, spelling)
           AS usual_spelling,
       count(*) AS row_count
FROM (SELECT region, city FROM stg_customers UNION ALL SELECT region, city FROM dim_merchant)
UNPIVOT (spelling FOR column_name IN (region, city))
WHERE spelling <> ''
GROUP BY column_name, spelling
QUALIFY spelling <> usual_spelling
