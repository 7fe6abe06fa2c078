SELECT orphan.relation, orphan.column_name, missing_id, min(id) AS suggested_id, count(*) AS orphan_rows
FROM (SELECT *, upper(regexp_replace(missing_id, '[^\pL\pN]', '', 'g')) AS loose_id FROM check_relationships) orphan
JOIN (SELECT DISTINCT column_name, unnest(keys) AS id FROM relation_keys) parent
  ON parent.column_name = orphan.column_name AND upper(regexp_replace(id, '[^\pL\pN]', '', 'g')) = loose_id
WHERE loose_id <> ''
GROUP BY ALL
HAVING count(DISTINCT id) = 1
