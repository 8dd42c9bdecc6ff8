-- The next event of the day after each kept attempt that ended before a purchase.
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
),
best AS (
    SELECT * FROM att
    QUALIFY row_number() OVER (
        PARTITION BY u, item, d
        ORDER BY (v IS NOT NULL)::INT + (c IS NOT NULL)::INT + (p IS NOT NULL)::INT DESC,
                 t0 DESC) = 1
),
spans AS (
    SELECT u, item, d, min(ts) AS first_ts, max(ts) AS last_ts
    FROM (SELECT *, sum((prev IS NULL OR prev <> n)::INT) OVER (PARTITION BY u, item, d ORDER BY ts) AS run FROM lab)
    GROUP BY u, item, d, run
),
gone AS (
    SELECT b.u, b.d, s.last_ts AS ts,
           CASE WHEN c IS NOT NULL THEN 'add_to_cart' WHEN v IS NOT NULL THEN 'view_item' ELSE 'select_item' END AS last_step
    FROM best b JOIN spans s ON s.u = b.u AND s.item IS NOT DISTINCT FROM b.item AND s.d = b.d
                            AND s.first_ts = coalesce(c, v, t0)
    WHERE p IS NULL
),
later AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts, min(event_name) AS name
    FROM shop_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2
),
acted AS (
    SELECT g.u, g.last_step, CASE WHEN CAST(make_timestamp(l.ts) AS DATE) = g.d THEN l.name END AS next_event
    FROM gone g ASOF LEFT JOIN later l ON g.u = l.u AND g.ts < l.ts
)
SELECT last_step, next_event, count(*) AS attempts, count(DISTINCT u) AS clients,
       count(*) / sum(count(*)) OVER (PARTITION BY last_step) AS share
FROM acted GROUP BY last_step, next_event
