WITH weeks AS (
    SELECT customer_id, date_trunc('week', purchased_at)::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM purchases
), cohorts AS (
    SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM weeks GROUP BY ALL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INT AS weeks_since, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention
FROM weeks JOIN cohorts USING (cohort_week)
GROUP BY 1, 2, 3
