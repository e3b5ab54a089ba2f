-- Every distinct time text, read as ISO time only and as either format.
WITH texts AS (
    SELECT order_timestamp AS text FROM raw_orders
    UNION SELECT order_timestamp FROM good_records
    UNION SELECT created_at FROM raw_customers
    UNION SELECT event_timestamp FROM web_events
), parts AS (
    SELECT text, trim(text, E' \t\r\n') AS bare, regexp_extract(
        bare,
        '^(\d{4}-\d\d-\d\d)(?:[T ]((?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d)(?:(\.\d{1,6})\d*)?'
            || '(?:Z|([+-])(\d\d):([0-5]\d))?)?$',
        ['day', 'clock', 'fraction', 'sign', 'hours', 'minutes']
    ) AS iso
    FROM texts
), clocks AS (
    SELECT
        text,
        coalesce(try_cast(iso.hours AS INT) * 60 + try_cast(iso.minutes AS INT), 0) AS ahead,
        CASE WHEN iso.day >= '0001' AND ahead <= 18 * 60 THEN
            try_cast(trim(iso.day || ' ' || iso.clock || iso.fraction) AS TIMESTAMP)
            - to_minutes(if(iso.sign = '-', -ahead, ahead))
        END AS iso_time,
        CASE WHEN regexp_full_match(bare, '\d\d/\d\d/\d{4} \d\d:\d\d:[0-5]\d') AND bare NOT LIKE '%/0000 %' THEN
            try_strptime(bare, '%d/%m/%Y %H:%M:%S')
        END AS day_first_time
    FROM parts
)
SELECT text, iso_time, coalesce(iso_time, day_first_time) AS any_time FROM clocks
