WITH touches AS (
    SELECT customer_id, event_time, arg_max(utm_source, event_id) AS source
    FROM clean_events WHERE utm_source IS NOT NULL GROUP BY ALL
)
SELECT
    any_time::DATE AS order_date, if(event_time + INTERVAL 168 HOURS >= any_time, source, NULL) AS utm_source,
    currency AS order_currency, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
    coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
FROM accepted_lines l
ASOF LEFT JOIN touches t ON t.customer_id = l.customer_id AND t.event_time <= l.any_time
WHERE any_time IS NOT NULL
GROUP BY ALL
