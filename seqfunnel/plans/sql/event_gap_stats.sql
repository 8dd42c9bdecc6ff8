-- First-occurrence gap statistics per day and name.
WITH f AS (
    SELECT user_pseudo_id AS u, CAST(make_timestamp(event_timestamp) AS DATE) AS d, event_name AS n, min(event_timestamp) AS ts
    FROM shop_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2, 3
),
g AS (
    SELECT *, (lead(ts) OVER (PARTITION BY u, d ORDER BY ts, n) - ts) // 1000000 AS gap FROM f
),
st AS (
    SELECT d AS event_day, n AS event_name, avg(gap) AS mean_gap, count(DISTINCT u) AS n_users
    FROM g GROUP BY d, n
),
dm AS (SELECT d AS event_day, avg(gap) AS day_mean FROM g GROUP BY d)
SELECT st.event_day, st.event_name, dm.day_mean, st.mean_gap, st.n_users
FROM st JOIN dm USING (event_day)
