-- Every amount or installment text that can be read, as money and as a whole number.
SELECT text,
       try_cast(digits AS DECIMAL(18, 2)) AS money,
       try_cast(try_cast(digits AS DECIMAL(18, 0)) AS INTEGER) AS whole
FROM (
    SELECT DISTINCT text,
           regexp_extract(text, '^[[:space:]]*([+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?)[[:space:]]*$', 1) AS digits
    FROM (SELECT unnest([amount, installments]) AS text FROM raw_transactions)
)
WHERE digits <> ''
