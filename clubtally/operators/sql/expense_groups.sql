-- Connected groups of users by brute-force reachability (small inputs only).
, links AS (
    SELECT DISTINCT rep.from_user AS a, rep.to_user AS b
    FROM (SELECT unnest(repayments) AS rep FROM current_expenses)
    WHERE rep.from_user IS NOT NULL AND rep.to_user IS NOT NULL
),
edges AS (SELECT a, b FROM links UNION SELECT b, a FROM links),
people AS (SELECT a AS u FROM edges),
reach(u, v) AS (
    SELECT u, u FROM people
    UNION
    SELECT r.u, e.b FROM reach r JOIN edges e ON r.v = e.a
),
labelled AS (SELECT u AS user_id, min(v) AS group_id FROM reach GROUP BY u)
SELECT user_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size FROM labelled
