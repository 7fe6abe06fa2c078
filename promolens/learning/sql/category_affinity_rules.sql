WITH RECURSIVE items AS (
    SELECT DISTINCT customer_id || date_trunc('month', day) AS basket, category
    FROM valid_purchases
    WHERE customer_exists AND category <> 'unknown'
), subsets AS (
    SELECT basket, []::VARCHAR[] AS members FROM items GROUP BY basket
    UNION ALL
    SELECT basket, list_append(members, category)
    FROM subsets JOIN items USING (basket)
    WHERE category > coalesce(members[-1], '')
), counts AS (
    SELECT members, count(*) AS baskets FROM subsets GROUP BY members
), rules AS (
    SELECT *, unnest(members) AS consequent, (SELECT max(baskets) FROM counts) AS total
    FROM counts WHERE len(members) > 1
)
SELECT array_to_string(rest.members, ',') AS antecedent, consequent, rules.baskets,
       rules.baskets / rest.baskets AS confidence, confidence / (alone.baskets / total) AS lift
FROM rules
JOIN counts rest ON rest.members = list_filter(rules.members, lambda member: member <> consequent)
JOIN counts alone ON alone.members = [consequent]
WHERE rules.baskets * 100 >= total
