-- Sessions and distinct users per path of funnel-step runs within a reported session.
WITH ev AS (
    SELECT DISTINCT user_pseudo_id AS u,
           (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid,
           event_timestamp AS ts, event_name AS n
    FROM shop_events
    WHERE event_name IN ('select_item', 'view_item', 'add_to_cart', 'purchase')
      AND user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
),
kept AS (
    SELECT * FROM ev WHERE sid IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY u, sid, ts) = 1
),
lab AS (SELECT *, lag(n) OVER (PARTITION BY u, sid ORDER BY ts) AS prev FROM kept),
runs AS (SELECT * FROM lab WHERE prev IS NULL OR prev <> n),
sp AS (SELECT u, sid, string_agg(n, ',' ORDER BY ts) AS event_seq FROM runs GROUP BY u, sid)
SELECT event_seq, count(*) AS n_sessions, count(DISTINCT u) AS n_users
FROM sp GROUP BY event_seq
