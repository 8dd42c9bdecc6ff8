-- Funnel per (user, UTC day) over step events of any item.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase') AND user_pseudo_id IS NOT NULL
),
kept AS (
    SELECT * FROM ev
    QUALIFY count(*) OVER (PARTITION BY u, ts) = 1
),
lab AS (
    SELECT *, lag(n) OVER (PARTITION BY u, d ORDER BY ts) AS prev FROM kept
),
runs AS (SELECT * FROM lab WHERE prev IS NULL OR prev <> n),
seq AS (
    SELECT *,
           lead(n, 1) OVER w AS n1, lead(ts, 1) OVER w AS t1,
           lead(n, 2) OVER w AS n2, lead(ts, 2) OVER w AS t2,
           lead(n, 3) OVER w AS n3, lead(ts, 3) OVER w AS t3
    FROM runs WINDOW w AS (PARTITION BY u, d ORDER BY ts)
),
att AS (
    SELECT *, ts AS t0,
           CASE WHEN n1 = 'view_item' THEN t1 END AS v,
           CASE WHEN n1 = 'view_item' AND n2 = 'add_to_cart' THEN t2 END AS c,
           CASE WHEN n1 = 'view_item' AND n2 = 'add_to_cart'
                     AND n3 = 'purchase' THEN t3 END AS p
    FROM seq WHERE n = 'select_item'
),
best AS (
    SELECT * FROM att
    QUALIFY row_number() OVER (
        PARTITION BY u, d
        ORDER BY (v IS NOT NULL)::INT + (c IS NOT NULL)::INT + (p IS NOT NULL)::INT DESC,
                 t0 DESC) = 1
)
SELECT d AS event_day, count(t0) AS select_item, count(v) AS view_item, count(c) AS add_to_cart, count(p) AS purchase
FROM best GROUP BY d
