SELECT feed, column_name, count(*) - count(text) AS null_count,
       count(*) FILTER (trim(text) = '') AS blank_count,
       count(*) FILTER (trim(text) <> '' AND trim(text) <> text) AS padded_count,
       count(DISTINCT text) AS distinct_count, max(length(text))::INT AS max_length,
       first(text ORDER BY copies DESC, text) AS top_value, max(copies) AS top_count
FROM (SELECT *, count(text) OVER (PARTITION BY feed, column_name, text) AS copies FROM raw_cells)
GROUP BY feed, column_name
