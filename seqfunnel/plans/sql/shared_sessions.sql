-- Pairs whose session id has more than one user.
WITH p AS (
    SELECT DISTINCT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS ga_session_id FROM shop_events
),
q AS (SELECT * FROM p WHERE ga_session_id IS NOT NULL),
c AS (SELECT ga_session_id, count(DISTINCT user_pseudo_id) AS n_users FROM q GROUP BY 1)
SELECT q.user_pseudo_id, q.ga_session_id, c.n_users FROM q JOIN c USING (ga_session_id)
WHERE c.n_users > 1
