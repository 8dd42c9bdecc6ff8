-- Sessions that viewed both products of a pair. Names are cleaned of the references the export uses.
WITH entries AS (
    SELECT user_pseudo_id AS u,
           list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
           unnest(items).item_name AS raw
    FROM shop_events WHERE event_name = 'view_item'
),
viewed AS (
    SELECT DISTINCT u, s, trim(regexp_replace(replace(replace(replace(raw, '&quot;', '"'), '&#39;', ''''),
                                                      '&amp;', '&'), '\s+', ' ', 'g')) AS item
    FROM entries WHERE u IS NOT NULL AND s IS NOT NULL AND raw IS NOT NULL AND trim(raw) <> '(not set)'
),
totals AS (SELECT item, count(*) AS n FROM viewed GROUP BY item)
SELECT a.item AS item_a, b.item AS item_b, count(*) AS sessions_both,
       any_value(ta.n) AS sessions_a, any_value(tb.n) AS sessions_b
FROM viewed a JOIN viewed b ON a.u = b.u AND a.s = b.s AND a.item < b.item
JOIN totals ta ON ta.item = a.item JOIN totals tb ON tb.item = b.item
GROUP BY a.item, b.item
