-- Time of and seconds to the user's next event that day.
WITH e AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n, CAST(make_timestamp(event_timestamp) AS DATE) AS d
    FROM shop_events WHERE user_pseudo_id IS NOT NULL
),
g AS (SELECT *, lead(ts) OVER (PARTITION BY u, d ORDER BY ts, n) AS nts FROM e)
SELECT u AS user_pseudo_id, make_timestamp(ts) AS event_ts, n AS event_name, d AS event_day,
       make_timestamp(nts) AS next_ts, ((nts - ts) // 1000000)::BIGINT AS gap_seconds
FROM g
