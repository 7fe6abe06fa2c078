SELECT feed, key_value, count(*) AS n, count(DISTINCT fields) AS distinct_rows
FROM raw_rows
WHERE key_value IS NOT NULL
GROUP BY ALL
HAVING n > 1
