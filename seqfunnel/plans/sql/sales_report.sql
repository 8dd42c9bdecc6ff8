-- Orders, units and sales by month, region and category, with all subtotals.
WITH p AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts, geo.country AS c, items,
           nullif(nullif(ecommerce.transaction_id, ''), '(not set)') AS tid
    FROM shop_events WHERE event_name = 'purchase'
),
keyed AS (SELECT *, {'tid': tid, 'u': CASE WHEN tid IS NULL THEN u END, 'ts': CASE WHEN tid IS NULL THEN ts END} AS o FROM p),
sent AS (SELECT * FROM keyed QUALIFY ts = min(ts) OVER (PARTITION BY o)),
placed AS (SELECT o, min(ts) AS ts, min(c) AS c FROM sent GROUP BY o),
lines AS (
    SELECT DISTINCT o, it.item_id, it.item_name, it.item_category AS cat, it.price, it.quantity, 1 AS line
    FROM (SELECT o, unnest(items) AS it FROM sent)
),
sold AS (
    SELECT placed.o, strftime(make_timestamp(ts), '%Y-%m') AS month, coalesce(region_group, 'unknown') AS region,
           coalesce(nullif(lower(trim(cat)), ''), 'unknown') AS category,
           CASE WHEN line IS NULL THEN 0 ELSE coalesce(quantity, 1) END AS units, coalesce(price, 0) AS price
    FROM placed LEFT JOIN lines ON placed.o = lines.o LEFT JOIN country_zones ON country = c
)
SELECT month, region, category, count(DISTINCT o) AS orders, sum(units)::BIGINT AS units, sum(units * price) AS sales
FROM sold GROUP BY CUBE (month, region, category)
