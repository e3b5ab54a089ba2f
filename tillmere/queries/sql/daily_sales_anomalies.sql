WITH daily AS (
    SELECT any_time::DATE AS day, channel, count(*) AS lines FROM accepted_lines WHERE any_time IS NOT NULL GROUP BY ALL
), judged AS (
    SELECT DISTINCT day + unnest([0, 7, 14, 21, 28]) AS order_date, channel FROM daily
), compared AS (
    SELECT order_date, j.channel, coalesce(max(lines) FILTER (day = order_date), 0) AS line_count,
        median(lines::DOUBLE) FILTER (order_date - day IN (7, 14, 21, 28)) AS baseline
    FROM judged j JOIN daily d ON d.channel IS NOT DISTINCT FROM j.channel
    WHERE order_date <= (SELECT max(folder_date) FROM raw_orders)
    GROUP BY ALL
)
SELECT *,
    CASE
        WHEN baseline IS NULL THEN 'no_history' WHEN line_count > baseline * 2 THEN 'spike'
        WHEN line_count * 2 < baseline THEN 'drop' ELSE 'normal'
    END AS verdict
FROM compared
