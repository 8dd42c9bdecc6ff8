-- Orders credited to the campaign that last brought the client.
WITH visits AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts,
           list_filter(string_split(regexp_extract(split_part(
               list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '#', 1), '\?(.*)$', 1), '&'),
               lambda x: split_part(x, '=', 1) = 'utm_campaign')[1] AS pair
    FROM shop_events WHERE user_pseudo_id IS NOT NULL
),
tagged AS (SELECT u, ts, pair[14:] AS campaign FROM visits WHERE pair[14:] <> ''),
latest AS (SELECT u, ts, min(campaign) AS campaign FROM tagged GROUP BY u, ts),
p AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts, ecommerce.purchase_revenue AS r,
           nullif(nullif(ecommerce.transaction_id, ''), '(not set)') AS tid
    FROM shop_events WHERE event_name = 'purchase'
),
keyed AS (SELECT *, CASE WHEN tid IS NULL THEN {'u': u, 'ts': ts} END AS own FROM p),
ranked AS (SELECT *, min(ts) OVER (PARTITION BY tid, own) AS first_ts FROM keyed),
orders AS (
    SELECT min(u) FILTER (ts = first_ts) AS u, min(ts) AS ts, max(r) FILTER (ts = first_ts) AS r FROM ranked GROUP BY tid, own
),
credited AS (
    SELECT l.campaign, count(*) AS n, sum(coalesce(o.r, 0)) AS r
    FROM orders o ASOF LEFT JOIN latest l ON l.u = o.u AND l.ts <= o.ts GROUP BY l.campaign
),
brought AS (SELECT campaign, count(DISTINCT u) AS clients FROM tagged GROUP BY campaign)
SELECT coalesce(c.campaign, b.campaign) AS campaign, coalesce(clients, 0) AS clients, coalesce(n, 0) AS orders, coalesce(r, 0) AS revenue
FROM credited c FULL JOIN brought b ON b.campaign = c.campaign
