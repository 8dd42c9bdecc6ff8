-- Per UTC day: distinct clients, session ids and rows.
SELECT CAST(make_timestamp(event_timestamp) AS DATE) AS event_day, count(DISTINCT user_pseudo_id) AS n_clients,
       count(DISTINCT (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value) AS n_sessions, count(*) AS n_rows
FROM shop_events GROUP BY 1
