WITH lines AS (
    SELECT file_name, line_no, regexp_replace(line_text, if(line_no = 1, '^\x{FEFF}|\r$', '\r$'), '', 'g') AS text,
           if(regexp_full_match(text || ',', '(("([^"]|"")*"|[^",]*),)*'),
              list_transform(regexp_extract_all(text || ',', '("([^"]|"")*"|[^",]*),', 1),
                             lambda field: nullif(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), '')),
              NULL) AS fields
    FROM transaction_csv_lines
), judged AS (
    SELECT line.file_name, line.line_no,
           ['transaction_id', 'customer_id', 'card_id', 'merchant_id', 'transaction_date', 'amount', 'currency',
            'installments', 'transaction_status', 'transaction_type'] AS declared,
           CASE WHEN list_sort(list_filter(header.fields, lambda name: list_contains(declared, name)))
                     IS DISTINCT FROM list_sort(declared) THEN 'bad_header'
                WHEN len(line.fields) IS DISTINCT FROM len(header.fields) THEN 'malformed'
                ELSE 'loaded' END AS outcome,
           if(outcome = 'loaded',
              list_transform(declared, lambda name: line.fields[list_position(header.fields, name)]), NULL) AS v
    FROM lines line
    LEFT JOIN lines header ON header.file_name = line.file_name AND header.line_no = 1
    WHERE line.line_no > 1 AND line.text <> ''
)
SELECT file_name, line_no, outcome, v[1] AS transaction_id, v[2] AS customer_id, v[3] AS card_id, v[4] AS merchant_id,
       v[5] AS transaction_date, v[6] AS amount, v[7] AS currency, v[8] AS installments, v[9] AS transaction_status,
       v[10] AS transaction_type
FROM judged
