-- The last step of every checkout, by device category, with the value of its goods.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d,
           list_position(['begin_checkout', 'add_shipping_info', 'add_payment_info', 'purchase'], event_name) AS k
    FROM shop_events WHERE k IS NOT NULL AND user_pseudo_id IS NOT NULL
),
runs AS (SELECT * FROM ev QUALIFY k IS DISTINCT FROM lag(k) OVER (PARTITION BY u, d ORDER BY ts, k)),
ahead AS (
    SELECT u, ts, k, lead(k, 1) OVER w AS k1, lead(k, 2) OVER w AS k2, lead(k, 3) OVER w AS k3
    FROM runs WINDOW w AS (PARTITION BY u, d ORDER BY ts, k)
),
checkouts AS (
    SELECT u, ts, CASE WHEN k1 = 2 AND k2 = 3 AND k3 = 4 THEN 'purchase' WHEN k1 = 2 AND k2 = 3 THEN 'add_payment_info'
                       WHEN k1 = 2 THEN 'add_shipping_info' ELSE 'begin_checkout' END AS last_step
    FROM ahead WHERE k = 1
),
starts AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts, device.category AS category, items
    FROM shop_events WHERE event_name = 'begin_checkout'
),
goods AS (
    SELECT u, ts, sum(coalesce(price, 0) * coalesce(quantity, 1)) AS value
    FROM (SELECT DISTINCT u, ts, it.item_id, it.item_name, it.price, it.quantity
          FROM (SELECT u, ts, unnest(items) AS it FROM starts))
    GROUP BY u, ts
),
devices AS (SELECT u, ts, min(category) AS category FROM starts GROUP BY u, ts)
SELECT category, last_step, count(*) AS checkouts, sum(coalesce(value, 0)) AS checkout_value
FROM checkouts JOIN devices USING (u, ts) LEFT JOIN goods USING (u, ts) GROUP BY category, last_step
