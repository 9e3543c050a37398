-- Plain power iteration, for long enough to settle to twelve digits.
WITH RECURSIVE completions AS (
    SELECT lag(e.user_id) OVER (PARTITION BY t.process_instance_id ORDER BY e.id) AS giver, e.user_id AS taker
    FROM {{events/tracked_events}} e
    JOIN task t ON t.id = e.task_id
    WHERE e.type = 'COMPLETED' AND e.user_id IS NOT NULL AND t.process_instance_id IS NOT NULL
), handovers AS MATERIALIZED (
    SELECT * FROM completions WHERE giver <> taker
), users AS MATERIALIZED (
    SELECT user_id, count(*) FILTER (gives) AS handed_out, count(*) FILTER (NOT gives) AS handed_in,
           count(*) OVER () AS everyone
    FROM (SELECT giver AS user_id, true AS gives FROM handovers UNION ALL SELECT taker, false FROM handovers)
    GROUP BY user_id
), flows AS MATERIALIZED (
    SELECT giver, taker, 1 / handed_out AS share, false AS is_sink, everyone
    FROM handovers JOIN users ON user_id = giver
    UNION ALL
    SELECT user_id, user_id, 0, handed_out = 0, everyone FROM users
), scores (step, user_id, score) AS (
    SELECT 0, user_id, CAST(1 / everyone AS DOUBLE) FROM users
    UNION ALL
    SELECT step + 1, taker,
           0.15 / everyone + 0.85 * (sum(sum(if(is_sink, score, 0))) OVER () / everyone + sum(score * share))
    FROM scores
    JOIN flows ON giver = user_id
    WHERE step < 180
    GROUP BY step, taker, everyone
)
SELECT user_id, handed_out, handed_in, score FROM users JOIN scores USING (user_id) WHERE step = 180
