-- Names with several ids and ids with several names.
WITH p AS (
    SELECT DISTINCT it.item_id AS id, it.item_name AS name
    FROM (SELECT unnest(items) AS it FROM shop_events)
    WHERE it.item_id IS NOT NULL AND it.item_name IS NOT NULL
      AND it.item_id <> '(not set)' AND it.item_name <> '(not set)'
)
SELECT 'name' AS kind, name AS value, count(*) AS n_others, list_sort(list(id)) AS others
FROM p GROUP BY name HAVING count(*) > 1
UNION ALL
SELECT 'id', id, count(*), list_sort(list(name)) FROM p GROUP BY id HAVING count(*) > 1
