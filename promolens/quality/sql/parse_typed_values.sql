SELECT column_name, text AS raw_value, count(*) AS row_count,
       if(column_name = 'transaction_date', moment, NULL) AS as_timestamp,
       if(column_name = 'birth_date', moment::DATE, NULL) AS as_date,
       if(column_name = 'amount', money, NULL) AS as_decimal,
       if(column_name = 'installments', whole, NULL) AS as_integer
FROM raw_cells
LEFT JOIN readable_times USING (text)
LEFT JOIN readable_numbers USING (text)
WHERE text IS NOT NULL AND column_name IN ('transaction_date', 'birth_date', 'amount', 'installments')
GROUP BY ALL
