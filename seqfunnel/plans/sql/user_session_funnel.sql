-- Co-occurrence session funnel for one user.
WITH ev AS (
    SELECT event_name AS n, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid, device.category AS category
    FROM shop_events WHERE user_pseudo_id = '2000000007.1690000000'
),
s AS (SELECT DISTINCT category, sid FROM ev WHERE n = 'select_item')
SELECT category, count(DISTINCT sid) AS select_item_events,
       count(DISTINCT CASE WHEN s.sid IN (SELECT sid FROM ev WHERE n = 'view_item' AND sid IS NOT NULL) THEN s.sid END) AS view_item_events,
       count(DISTINCT CASE WHEN s.sid IN (SELECT sid FROM ev WHERE n = 'add_to_cart' AND sid IS NOT NULL) THEN s.sid END) AS add_to_cart_events,
       count(DISTINCT CASE WHEN s.sid IN (SELECT sid FROM ev WHERE n = 'purchase' AND sid IS NOT NULL) THEN s.sid END) AS purchase_events
FROM s GROUP BY category
