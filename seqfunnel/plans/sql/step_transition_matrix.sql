-- Transitions between consecutive step runs of a user's day, with start and end states.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
      AND user_pseudo_id IS NOT NULL
),
kept AS (SELECT * FROM ev QUALIFY count(*) OVER (PARTITION BY u, ts) = 1),
lab AS (SELECT *, lag(n) OVER (PARTITION BY u, d ORDER BY ts) AS prev FROM kept),
runs AS (SELECT * FROM lab WHERE prev IS NULL OR prev <> n),
seq AS (SELECT *, lead(n) OVER (PARTITION BY u, d ORDER BY ts) AS nxt FROM runs),
t AS (
    SELECT coalesce(prev, 'start') AS from_step, n AS to_step FROM seq
    UNION ALL
    SELECT n, 'end' FROM seq WHERE nxt IS NULL
),
c AS (SELECT from_step, to_step, count(*) AS n FROM t GROUP BY ALL)
SELECT from_step, to_step, n, n / sum(n) OVER (PARTITION BY from_step) AS probability FROM c
