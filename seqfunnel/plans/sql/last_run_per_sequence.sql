-- The last run of each sequence and its path.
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
sp AS (
    SELECT u, item, d, string_agg(n, ',' ORDER BY ts) AS event_seq,
           count(DISTINCT ts) AS n_times, arg_max(n, ts) AS last_n, max(ts) AS last_ts
    FROM runs GROUP BY u, item, d
)
SELECT u AS user_pseudo_id, item AS item_name, d AS event_day, last_n AS event_name,
       make_timestamp(last_ts) AS run_ts, event_seq FROM sp
