-- Clients first seen in a week that have an event in each later week.
WITH weeks AS (
    SELECT DISTINCT user_pseudo_id AS u, date_trunc('week', make_timestamp(event_timestamp))::DATE AS w
    FROM shop_events WHERE user_pseudo_id IS NOT NULL
),
cohorts AS (SELECT u, min(w) AS cohort FROM weeks GROUP BY u),
sizes AS (SELECT cohort, count(*) AS n FROM cohorts GROUP BY cohort)
SELECT cohort AS cohort_week, (date_diff('day', cohort, w) / 7)::INT AS weeks_later,
       count(*) AS clients, n AS cohort_size, count(*) / n AS retention
FROM weeks JOIN cohorts USING (u) JOIN sizes USING (cohort)
GROUP BY cohort, w, n
