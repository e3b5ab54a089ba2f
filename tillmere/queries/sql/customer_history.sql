WITH timeline AS (
    SELECT customer_id, changed_at AT TIME ZONE 'UTC' AS moment,
        if(removed, NULL, [country, state, loyalty_tier]) AS profile
    FROM customer_changes
    QUALIFY update_id = max(update_id) OVER (PARTITION BY customer_id, changed_at)
    UNION ALL SELECT customer_id, NULL, [country, state, loyalty_tier] FROM customer_master
), turns AS (
    SELECT * FROM timeline
    QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY customer_id ORDER BY moment NULLS FIRST)
), periods AS (
    SELECT *, lead(moment) OVER (PARTITION BY customer_id ORDER BY moment NULLS FIRST) AS valid_to FROM turns
)
SELECT
    customer_id, (row_number() OVER (PARTITION BY customer_id ORDER BY moment NULLS FIRST))::INT AS version_number,
    profile[1] AS country, profile[2] AS state, profile[3] AS loyalty_tier,
    moment AS valid_from, valid_to, valid_to IS NULL AS is_current
FROM periods
WHERE profile IS NOT NULL
