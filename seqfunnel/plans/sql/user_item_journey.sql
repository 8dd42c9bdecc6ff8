-- One client's item events with what the item funnel makes of them.
WITH ev AS (
    SELECT DISTINCT event_timestamp AS ts, event_name AS n, CAST(make_timestamp(event_timestamp) AS DATE) AS d,
           unnest(CASE WHEN len(items) = 0 THEN [NULL::VARCHAR]
                       ELSE list_transform(items, lambda x: x.item_name) END) AS item
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
      AND user_pseudo_id = '2000000007.1690000000'
),
amb AS (SELECT item, ts FROM ev GROUP BY item, ts HAVING count(DISTINCT n) > 1),
flagged AS (
    SELECT *, EXISTS (SELECT 1 FROM amb a WHERE a.ts = e.ts
                      AND (a.item = e.item OR a.item IS NULL OR e.item IS NULL)) AS gone
    FROM ev e
),
lab AS (SELECT *, lag(n) OVER w AS prev FROM flagged WHERE NOT gone WINDOW w AS (PARTITION BY item, d ORDER BY ts)),
numbered AS (
    SELECT *, sum(CASE WHEN prev IS NOT NULL AND prev <> n THEN 1 ELSE 0 END)
                  OVER (PARTITION BY item, d ORDER BY ts) AS run
    FROM lab
),
runs AS (SELECT item, d, run, any_value(n) AS n, min(ts) AS ts FROM numbered GROUP BY item, d, run),
attempts AS (
    SELECT s.item, s.d, s.run, s.ts,
           1 + CASE WHEN v.run IS NULL THEN 0 WHEN c.run IS NULL THEN 1 WHEN p.run IS NULL THEN 2 ELSE 3 END AS depth
    FROM runs s
    LEFT JOIN runs v ON v.item = s.item AND v.d = s.d AND v.run = s.run + 1 AND v.n = 'view_item'
    LEFT JOIN runs c ON c.item = s.item AND c.d = s.d AND c.run = v.run + 1 AND c.n = 'add_to_cart'
    LEFT JOIN runs p ON p.item = s.item AND p.d = s.d AND p.run = c.run + 1 AND p.n = 'purchase'
    WHERE s.n = 'select_item'
),
best AS (
    SELECT *, row_number() OVER (PARTITION BY item, d ORDER BY depth DESC, ts DESC) = 1 AS is_best FROM attempts
)
SELECT e.item AS item_name, make_timestamp(e.ts) AS event_ts, e.n AS event_name, e.d AS event_day, e.gone AS dropped,
       r.run::BIGINT AS run_id, make_timestamp(b.ts) AS attempt_ts, coalesce(b.is_best, false) AS counted
FROM flagged e
LEFT JOIN numbered r ON r.ts = e.ts AND r.n = e.n AND r.item IS NOT DISTINCT FROM e.item AND NOT e.gone
LEFT JOIN best b ON b.item IS NOT DISTINCT FROM e.item AND b.d = e.d AND r.run BETWEEN b.run AND b.run + b.depth - 1
