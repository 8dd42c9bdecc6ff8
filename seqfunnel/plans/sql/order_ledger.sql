-- Orders, each once, with what was first sent about them.
WITH p AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts, geo.country AS c, ecommerce.purchase_revenue AS r,
           nullif(nullif(ecommerce.transaction_id, ''), '(not set)') AS tid
    FROM shop_events WHERE event_name = 'purchase'
),
keyed AS (SELECT *, CASE WHEN tid IS NULL THEN {'u': u, 'ts': ts} END AS own FROM p),
ranked AS (SELECT *, min(ts) OVER (PARTITION BY tid, own) AS first_ts FROM keyed)
SELECT tid AS transaction_id, min(u) FILTER (ts = first_ts) AS user_pseudo_id, make_timestamp(min(ts)) AS order_ts,
       min(c) FILTER (ts = first_ts) AS country, max(r) FILTER (ts = first_ts) AS revenue, count(DISTINCT ts) AS times_sent
FROM ranked GROUP BY tid, own
