-- Purchased products with the id reported, last known to the client, or listed under their name.
WITH entries AS (
    SELECT user_pseudo_id AS u, event_timestamp AS ts, event_name, unnest(items) AS it FROM shop_events
),
named AS (
    SELECT u, ts, event_name, it.item_name AS raw, it.item_id AS id,
           nullif(trim(regexp_replace(replace(replace(replace(it.item_name, '&quot;', '"'), '&#39;', ''''),
                                              '&amp;', '&'), '\s+', ' ', 'g')), '(not set)') AS name
    FROM entries
),
feed AS (
    SELECT trim(regexp_replace(replace(replace(replace(item_name, '&quot;', '"'), '&#39;', ''''),
                                       '&amp;', '&'), '\s+', ' ', 'g')) AS name,
           count(*) AS n, min(item_id) AS id
    FROM item_catalog GROUP BY 1
),
known AS (
    SELECT u, name, ts, min(id) AS id FROM named
    WHERE u IS NOT NULL AND name IS NOT NULL AND id IS NOT NULL AND id <> '(not set)' GROUP BY u, name, ts
),
bought AS (
    SELECT b.*, k.id AS past, f.n, f.id AS listed
    FROM (SELECT * FROM named WHERE event_name = 'purchase') b
    ASOF LEFT JOIN known k ON k.u = b.u AND k.name = b.name AND k.ts <= b.ts
    LEFT JOIN feed f ON f.name = b.name
)
SELECT u AS user_pseudo_id, make_timestamp(ts) AS event_ts, raw AS item_name, id AS item_id,
       CASE WHEN id IS NOT NULL AND id <> '(not set)' THEN id WHEN past IS NOT NULL THEN past
            WHEN n = 1 THEN listed END AS resolved_id,
       CASE WHEN id IS NOT NULL AND id <> '(not set)' THEN 'reported' WHEN past IS NOT NULL THEN 'history'
            WHEN n = 1 THEN 'catalog' WHEN n > 1 THEN 'ambiguous' ELSE 'unknown' END AS id_source
FROM bought
