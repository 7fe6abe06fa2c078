WITH conflicts AS (
    SELECT transaction_id, count(*) AS raw_rows, count(DISTINCT v) AS versions,
           bool_or(is_valid_transaction) AS any_valid
    FROM cleaned_transactions v
    GROUP BY transaction_id
    HAVING versions > 1
), differences AS (
    SELECT transaction_id, name, place
    FROM (
        SELECT transaction_id, unnest(range(9)) AS place,
               unnest([UNPACK(alias(COLUMNS(* EXCLUDE transaction_id)))]) AS name,
               unnest([UNPACK(COLUMNS(* EXCLUDE transaction_id)::VARCHAR)]) AS text
        FROM (SELECT * NOT LIKE 'is_%' FROM cleaned_transactions SEMI JOIN conflicts USING (transaction_id))
    )
    GROUP BY ALL
    HAVING count(DISTINCT [text]) > 1
)
SELECT transaction_id, raw_rows, versions, string_agg(name, ',' ORDER BY place) AS differing_columns,
       transaction_date AS kept_date, transaction_status AS kept_status,
       any_valid AND NOT is_valid_transaction AS lost_valid_purchase
FROM conflicts
JOIN differences USING (transaction_id)
JOIN stg_transactions USING (transaction_id)
GROUP BY ALL
