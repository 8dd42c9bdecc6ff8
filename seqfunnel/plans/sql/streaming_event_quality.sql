-- Per shard defect counts.
WITH base AS (
    SELECT event_date, count(*) AS n_rows,
           count(*) FILTER (WHERE user_pseudo_id IS NULL) AS n_null_user,
           count(*) FILTER (WHERE NOT list_bool_or(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), lambda p: p.value.int_value IS NOT NULL)) OR len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) = 0) AS n_no_session,
           count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) > 0 AND list_bool_and(list_transform(list_filter(event_params, lambda p: p.key = 'ga_session_id'), lambda p: p.value.int_value IS NULL AND p.value.string_value IS NOT NULL))) AS n_text_session,
           count(*) FILTER (WHERE len(list_filter(event_params, lambda p: p.key = 'ga_session_id')) >= 2) AS n_repeated_key,
           count(*) FILTER (WHERE strftime(CAST(make_timestamp(event_timestamp) AS DATE), '%Y%m%d') <> event_date) AS n_late
    FROM shop_events GROUP BY event_date
),
rep AS (
    SELECT event_date, sum(c - 1)::BIGINT AS n_repeats
    FROM (SELECT *, count(*) AS c FROM shop_events GROUP BY ALL) GROUP BY event_date
),
tie AS (
    SELECT event_date, sum(c)::BIGINT AS n_tied FROM (
        SELECT event_date, user_pseudo_id, event_timestamp, count(*) AS c
        FROM shop_events WHERE user_pseudo_id IS NOT NULL
        GROUP BY 1, 2, 3 HAVING count(DISTINCT event_name) > 1)
    GROUP BY event_date
)
SELECT b.event_date, b.n_rows, coalesce(r.n_repeats, 0)::BIGINT AS n_repeats, b.n_null_user,
       b.n_no_session, b.n_text_session, b.n_repeated_key, b.n_late,
       coalesce(t.n_tied, 0)::BIGINT AS n_tied
FROM base b LEFT JOIN rep r USING (event_date) LEFT JOIN tie t USING (event_date)
