-- Sessions rebuilt from 30-minute inactivity gaps.
WITH e AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS sid
    FROM shop_events WHERE user_pseudo_id IS NOT NULL
),
g AS (SELECT *, lag(ts) OVER (PARTITION BY u ORDER BY ts) AS pts FROM e),
s AS (
    SELECT *, sum(CASE WHEN pts IS NULL OR ts - pts > 1800000000 THEN 1 ELSE 0 END)
              OVER (PARTITION BY u ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS k
    FROM g
)
SELECT u AS user_pseudo_id, k::BIGINT AS session_index, make_timestamp(min(ts)) AS start_ts,
       make_timestamp(max(ts)) AS end_ts, count(DISTINCT (ts, n)) AS n_events,
       count(DISTINCT sid) AS n_session_ids
FROM s GROUP BY u, k
