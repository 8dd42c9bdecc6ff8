-- (user, item, instant) keys with two or more step names.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d,
           unnest(CASE WHEN len(items) = 0 THEN [NULL::VARCHAR]
                       ELSE list_transform(items, lambda x: x.item_name) END) AS item
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
      AND user_pseudo_id IS NOT NULL
)
SELECT u AS user_pseudo_id, item AS item_name, make_timestamp(ts) AS event_ts,
       count(DISTINCT n) AS n_names
FROM ev GROUP BY u, item, ts HAVING count(DISTINCT n) > 1
