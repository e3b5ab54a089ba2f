WITH daily AS (
    SELECT order_timestamp::DATE AS order_date, category, order_currency,
        coalesce(sum(line_total), 0)::DECIMAL(31, 2) AS revenue
    FROM validated_lines WHERE order_timestamp IS NOT NULL GROUP BY ALL
)
SELECT
    d.*,
    sum(if(d.order_date - e.order_date <= 6, e.revenue, 0))::DECIMAL(31, 2) AS revenue_7d,
    sum(if(d.order_date - e.order_date BETWEEN 7 AND 13, e.revenue, 0))::DECIMAL(31, 2) AS prior_7d,
    sum(if(e.order_date >= date_trunc('month', d.order_date), e.revenue, 0))::DECIMAL(31, 2) AS month_to_date,
    CASE WHEN prior_7d > 0 THEN revenue_7d / prior_7d END AS week_ratio
FROM daily d
JOIN daily e ON e.category IS NOT DISTINCT FROM d.category AND e.order_currency IS NOT DISTINCT FROM d.order_currency
    AND d.order_date - e.order_date BETWEEN 0 AND 31
GROUP BY 1, 2, 3, 4
