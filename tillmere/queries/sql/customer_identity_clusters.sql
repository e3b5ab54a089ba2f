WITH RECURSIVE traits AS (
    SELECT customer_id, 'email' AS kind,
        if(email LIKE '%@%', translate(trim(email, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            NULL) AS trait
    FROM (SELECT customer_id, email FROM customer_rows UNION SELECT customer_id, email FROM customer_changes)
    UNION SELECT customer_id, 'session', if(trim(session_id, ' ') = '', NULL, session_id) FROM event_rows
), holders AS (
    SELECT * FROM traits WHERE trim(customer_id, ' ') <> ''
), spokes AS (
    SELECT customer_id, min(customer_id) OVER (PARTITION BY kind, trait) AS hub FROM holders WHERE trait IS NOT NULL
), links AS MATERIALIZED (
    SELECT customer_id AS one, hub AS other FROM spokes UNION SELECT hub, customer_id FROM spokes
), reached AS (
    -- The smallest id of a cluster has no smaller neighbour, so it is enough to spread from such ids.
    SELECT customer_id AS origin, customer_id FROM holders ANTI JOIN links ON one = customer_id AND other < one
    UNION SELECT origin, other FROM reached JOIN links ON one = customer_id AND other > origin
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT customer_id, min(origin) AS cluster_id FROM reached GROUP BY ALL)
