-- Distinct repeat numbers of a name within a user's day.
WITH e AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n, CAST(make_timestamp(event_timestamp) AS DATE) AS d
    FROM shop_events WHERE user_pseudo_id IS NOT NULL
)
SELECT DISTINCT row_number() OVER (PARTITION BY u, d, n ORDER BY ts) AS n FROM e
