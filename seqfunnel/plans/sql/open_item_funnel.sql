-- Open funnel: per item and step, user-days reaching it and moving straight on.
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
nx AS (
    SELECT *, lead(n) OVER (PARTITION BY u, item, d ORDER BY ts) AS nn FROM runs
),
per_seq AS (
    SELECT item, u, d, n AS step,
           max(CASE WHEN (n, nn) IN (('select_item', 'view_item'), ('view_item', 'add_to_cart'),
                                     ('add_to_cart', 'purchase')) THEN 1 ELSE 0 END) AS cont
    FROM nx GROUP BY item, u, d, n
)
SELECT item AS item_name, step, count(*) AS reached,
       sum(CASE WHEN item IS NULL THEN 0 ELSE cont END)::BIGINT AS continued
FROM per_seq GROUP BY item, step
