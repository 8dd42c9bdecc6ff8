-- Co-occurrence session funnel from view.
WITH ev AS (
    SELECT event_name AS n, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, device.category AS category
    FROM shop_events
),
s AS (SELECT DISTINCT category, sid FROM ev WHERE n = 'view_item')
SELECT category, count(DISTINCT sid) AS view_item_events,
       count(DISTINCT CASE WHEN s.sid IN (SELECT sid FROM ev WHERE n = 'begin_checkout' AND sid IS NOT NULL) THEN s.sid END) AS begin_checkout_events,
       count(DISTINCT CASE WHEN s.sid IN (SELECT sid FROM ev WHERE n = 'purchase' AND sid IS NOT NULL) THEN s.sid END) AS purchase_events
FROM s GROUP BY category
