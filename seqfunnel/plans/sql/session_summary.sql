-- One row per client and reported session.
WITH ev AS (
    SELECT DISTINCT *, list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS s,
           regexp_extract(list_filter(event_params, lambda p: p.key = 'page_location')[1].value.string_value, '^[^?#]*') AS page,
           list_filter(event_params, lambda p: p.key = 'engagement_time_msec')[1].value.int_value AS ms
    FROM shop_events
),
views AS (
    SELECT *, row_number() OVER (PARTITION BY user_pseudo_id, s ORDER BY event_timestamp, page) AS first_n,
           row_number() OVER (PARTITION BY user_pseudo_id, s ORDER BY event_timestamp DESC, page) AS last_n
    FROM ev WHERE event_name = 'page_view' AND page IS NOT NULL
),
pages AS (
    SELECT user_pseudo_id AS u, s, max(page) FILTER (first_n = 1) AS landing, max(page) FILTER (last_n = 1) AS leaving
    FROM views GROUP BY user_pseudo_id, s
),
sessions AS (
    SELECT user_pseudo_id AS u, s, min(event_timestamp) AS a, max(event_timestamp) AS b,
           count(*) FILTER (event_name = 'page_view') AS n, sum(coalesce(ms, 0))::BIGINT AS ms, bool_or(event_name = 'purchase') AS bought
    FROM ev WHERE user_pseudo_id IS NOT NULL AND s IS NOT NULL GROUP BY user_pseudo_id, s
)
SELECT u AS user_pseudo_id, s AS ga_session_id, make_timestamp(a) AS start_ts, make_timestamp(b) AS end_ts,
       landing AS landing_page, leaving AS exit_page, n AS page_views, ms AS engagement_msec, bought AS purchased,
       bought OR n >= 2 OR b - a > 10000000 AS engaged
FROM sessions LEFT JOIN pages USING (u, s)
