SELECT feed, unnest(names) AS column_name, generate_subscripts(names, 1)::INT AS position, unnest(fields) AS text
FROM raw_rows
