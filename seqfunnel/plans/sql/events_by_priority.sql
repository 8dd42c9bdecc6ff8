-- Each user's distinct funnel events numbered by time, then step.
WITH e AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n
    FROM shop_events WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase') AND user_pseudo_id IS NOT NULL
)
SELECT u AS user_pseudo_id, make_timestamp(ts) AS event_ts, n AS event_name,
       row_number() OVER (PARTITION BY u ORDER BY ts, CASE n WHEN 'select_item' THEN 1 WHEN 'view_item' THEN 2 WHEN 'add_to_cart' THEN 3 ELSE 4 END) AS n
FROM e
