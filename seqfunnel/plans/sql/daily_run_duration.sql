-- Mean run duration per day and name, with the day's mean.
WITH e AS (
    SELECT DISTINCT user_pseudo_id AS u, event_timestamp AS ts, event_name AS n,
           CAST(make_timestamp(event_timestamp) AS DATE) AS d
    FROM shop_events WHERE user_pseudo_id IS NOT NULL
),
l AS (SELECT *, lag(n) OVER (PARTITION BY u, d ORDER BY ts, n) AS prev FROM e),
r AS (
    SELECT *, sum(CASE WHEN prev IS NOT NULL AND prev <> n THEN 1 ELSE 0 END)
              OVER (PARTITION BY u, d ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS run_id
    FROM l
),
runs AS (
    SELECT u, d, n, run_id, min(ts) AS st, max(ts) AS en,
           (max(ts) - min(ts)) // 1000000 AS dur
    FROM r GROUP BY u, d, n, run_id
)
SELECT d AS event_day, n AS event_name, any_value(dm) AS day_mean, avg(dur) AS mean_duration
FROM (SELECT *, avg(dur) OVER (PARTITION BY d) AS dm FROM runs) GROUP BY d, n
