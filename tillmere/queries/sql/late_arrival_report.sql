WITH records AS (
    SELECT 'raw_orders' AS dataset, order_timestamp AS text, landed_at FROM order_rows
    UNION ALL SELECT 'web_events', event_timestamp, landed_at FROM event_rows
), lags AS (
    SELECT dataset, ((landed_at AT TIME ZONE 'UTC')::DATE - any_time::DATE)::INT AS lag_days,
        count(*) AS row_count, count(DISTINCT any_time::DATE) AS dates_touched
    FROM records LEFT JOIN times USING (text)
    GROUP BY ALL
)
SELECT *, (
    SELECT sum(row_count) FILTER (o.lag_days <= l.lag_days) / sum(row_count)
    FROM lags o WHERE o.dataset = l.dataset AND o.lag_days IS NOT NULL
) AS cumulative_share
FROM lags l
