-- Products left in each client's cart since the last purchase.
WITH ev AS (SELECT DISTINCT * FROM shop_events WHERE user_pseudo_id IS NOT NULL),
entries AS (
    SELECT e.user_pseudo_id AS u, e.event_timestamp AS ts, e.event_name = 'add_to_cart' AS added, unnest(e.items) AS it
    FROM ev e
    WHERE e.event_name IN ('add_to_cart', 'remove_from_cart')
      AND NOT EXISTS (SELECT 1 FROM ev p WHERE p.event_name = 'purchase'
                      AND p.user_pseudo_id = e.user_pseudo_id AND p.event_timestamp >= e.event_timestamp)
),
named AS (
    SELECT u, ts, added, it.price AS price, coalesce(it.quantity, 1) AS q,
           trim(regexp_replace(replace(replace(replace(it.item_name, '&quot;', '"'), '&#39;', ''''),
                                       '&amp;', '&'), '\s+', ' ', 'g')) AS item
    FROM entries WHERE it.item_name IS NOT NULL
),
carts AS (
    SELECT u, item, sum(CASE WHEN added THEN q ELSE -q END)::BIGINT AS quantity, max(ts) FILTER (added) AS last_ts
    FROM named GROUP BY u, item
)
SELECT u AS user_pseudo_id, item AS item_name, quantity, make_timestamp(last_ts) AS last_added_ts,
       quantity * (SELECT max(n.price) FROM named n
                   WHERE n.u = c.u AND n.item = c.item AND n.ts = c.last_ts AND n.added) AS cart_value
FROM carts c WHERE last_ts IS NOT NULL AND quantity > 0
