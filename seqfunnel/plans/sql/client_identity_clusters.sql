-- Clients linked through shared session ids, by recursive reachability.
WITH RECURSIVE p AS (
    SELECT DISTINCT user_pseudo_id AS u, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid FROM shop_events
    WHERE user_pseudo_id IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value IS NOT NULL
),
e AS (SELECT DISTINCT a.u AS a, b.u AS b FROM p a JOIN p b USING (sid)),
reach(a, b) AS (
    SELECT a, b FROM e
    UNION
    SELECT reach.a, e.b FROM reach JOIN e ON reach.b = e.a
),
c AS (SELECT a AS u, min(b) AS cluster_id FROM reach GROUP BY a)
SELECT u AS user_pseudo_id, cluster_id, count(*) OVER (PARTITION BY cluster_id) AS cluster_size FROM c
