-- Every date or time text in the feeds that can be read, with its value.
WITH texts AS (
    SELECT unnest([created_at, birth_date]) AS text FROM raw_customers
    UNION SELECT created_at FROM raw_accounts
    UNION SELECT created_at FROM raw_cards
    UNION SELECT unnest([start_date, end_date]) FROM raw_campaigns
    UNION SELECT event_date FROM raw_campaign_events
    UNION SELECT transaction_date FROM raw_transactions
), parts AS (
    SELECT text, unnest(regexp_extract(
        text,
        '^[[:space:]]*(\d{4})([-/])(\d{1,2})([-/])(\d{1,2})'
            || '(?:[ T](\d{1,2}):(\d{1,2})(?::(\d{1,2})(?:\.(\d+))?)?(?:Z|[+-]\d\d:\d\d)?)?[[:space:]]*$',
        ['y', 'first_mark', 'mo', 'second_mark', 'd', 'h', 'mi', 's', 'fraction']))
    FROM texts
)
SELECT text,
       try_cast(concat_ws('-', y, mo, d) AS DATE)
           + make_time(('0' || h)::INT % 24, ('0' || mi)::INT % 60, ('0' || s)::INT % 60)
           + to_microseconds(rpad(fraction, 6, '0')::INT) AS moment
FROM parts
WHERE y > '0000' AND first_mark = second_mark
  AND ('0' || h)::INT < 24 AND ('0' || mi)::INT < 60 AND ('0' || s)::INT < 60
