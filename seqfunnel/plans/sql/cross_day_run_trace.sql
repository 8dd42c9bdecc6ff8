-- Run labels of funnel item events per (u, item), ties kept and ordered by step.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d,
           unnest(CASE WHEN len(items) = 0 THEN [NULL::VARCHAR]
                       ELSE list_transform(items, lambda x: x.item_name) END) AS item
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
      AND user_pseudo_id IS NOT NULL
),
lab AS (
    SELECT *, CASE n WHEN 'select_item' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3 ELSE 4 END AS r,
           lag(n) OVER (PARTITION BY u, item ORDER BY ts, CASE n WHEN 'select_item' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3 ELSE 4 END) AS prev
    FROM ev
)
SELECT u AS user_pseudo_id, make_timestamp(ts) AS event_ts, n AS event_name, item AS item_name,
       d AS event_day, r::INT AS step_rank, prev AS prev_event_name,
       (sum(CASE WHEN prev IS NOT NULL AND prev <> n THEN 1 ELSE 0 END)
           OVER (PARTITION BY u, item ORDER BY ts, r
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))::BIGINT AS run_id
FROM lab
