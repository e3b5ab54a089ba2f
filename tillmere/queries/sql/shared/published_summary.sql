SELECT
    row_number() OVER (
        ORDER BY order_date NULLS FIRST, channel NULLS FIRST, category NULLS FIRST, order_currency NULLS FIRST
    ) AS row_position,
    *,
    TIMESTAMP '2025-05-01 06:00:00' AS processed_at
FROM daily_summary
