SELECT merchant_id, if(name <> '', name, 'unknown') AS merchant_name, category AS merchant_category, region, city
FROM (
    SELECT DISTINCT ON (merchant_id)
           merchant_id, merchant_name AS name,
           if(merchant_category <> '', lower(merchant_category), 'unknown') AS category, region, city
    FROM (SELECT trim(COLUMNS(*)) FROM raw_merchants)
    WHERE merchant_id <> ''
    ORDER BY name, category, region, city
)
