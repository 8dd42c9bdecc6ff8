-- Median first-occurrence gap per day and name.
WITH f AS (
    SELECT user_pseudo_id AS u, CAST(make_timestamp(event_timestamp) AS DATE) AS d, event_name AS n, min(event_timestamp) AS ts
    FROM shop_events WHERE user_pseudo_id IS NOT NULL GROUP BY 1, 2, 3
),
g AS (
    SELECT *, (lead(ts) OVER (PARTITION BY u, d ORDER BY ts, n) - ts) // 1000000 AS gap FROM f
)
SELECT d AS event_day, n AS event_name, median(gap)::DOUBLE AS median_gap FROM g GROUP BY d, n
