WITH RECURSIVE views AS (
    SELECT page_path, lag(page_path) OVER (PARTITION BY session_id ORDER BY event_time, event_id) AS previous
    FROM clean_events WHERE event_type = 'page_view' AND session_id IS NOT NULL AND page_path IS NOT NULL
), moves AS MATERIALIZED (
    SELECT previous AS source, page_path AS target FROM views WHERE previous <> page_path
), paths AS MATERIALIZED (
    SELECT page_path, count(*) OVER () AS n,
        (SELECT count(*) FROM moves WHERE target = page_path) AS moves_in,
        (SELECT count(*) FROM moves WHERE source = page_path) AS moves_out
    FROM (SELECT DISTINCT page_path FROM views)
), scores AS (
    SELECT 0 AS pass, page_path, moves_in, moves_out, 1 / n AS score FROM paths
    UNION ALL
    SELECT pass + 1, page_path, moves_in, moves_out, 0.15 / n + 0.85 * (coalesce(inflow, 0) + stranded / n)
    FROM paths
    LEFT JOIN (
        SELECT target, sum(score / moves_out) AS inflow FROM scores JOIN moves ON source = page_path GROUP BY ALL
    ) ON target = page_path
    JOIN (SELECT pass, sum(if(moves_out = 0, score, 0)) AS stranded FROM scores GROUP BY ALL) ON pass < 20
)
SELECT * EXCLUDE (pass) FROM scores WHERE pass = 20
