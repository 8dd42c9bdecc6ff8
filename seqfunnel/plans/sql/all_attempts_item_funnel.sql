-- Item funnel over every attempt.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d,
           unnest(CASE WHEN len(items) = 0 THEN [NULL::VARCHAR]
                       ELSE list_transform(items, lambda x: x.item_name) END) AS item
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
      AND user_pseudo_id IS NOT NULL
),
amb AS (
    SELECT u, item, ts FROM ev GROUP BY u, item, ts HAVING count(DISTINCT n) > 1
),
kept AS (
    SELECT * FROM ev e
    WHERE NOT EXISTS (SELECT 1 FROM amb a
                      WHERE a.u = e.u AND a.ts = e.ts
                        AND (a.item = e.item OR a.item IS NULL OR e.item IS NULL))
),
lab AS (
    SELECT *, lag(n) OVER (PARTITION BY u, item, d ORDER BY ts) AS prev FROM kept
),
runs AS (SELECT * FROM lab WHERE prev IS NULL OR prev <> n),
seq AS (
    SELECT *,
           lead(n, 1) OVER w AS n1, lead(ts, 1) OVER w AS t1,
           lead(n, 2) OVER w AS n2, lead(ts, 2) OVER w AS t2,
           lead(n, 3) OVER w AS n3, lead(ts, 3) OVER w AS t3
    FROM runs WINDOW w AS (PARTITION BY u, item, d ORDER BY ts)
),
att AS (
    SELECT *, ts AS t0,
           CASE WHEN item IS NOT NULL AND n1 = 'view_item' THEN t1 END AS v,
           CASE WHEN item IS NOT NULL AND n1 = 'view_item' AND n2 = 'add_to_cart' THEN t2 END AS c,
           CASE WHEN item IS NOT NULL AND n1 = 'view_item' AND n2 = 'add_to_cart'
                     AND n3 = 'purchase' THEN t3 END AS p
    FROM seq WHERE n = 'select_item'
)
SELECT item AS item_name, count(t0) AS select_item, count(v) AS view_item, count(c) AS add_to_cart, count(p) AS purchase
FROM att GROUP BY item
