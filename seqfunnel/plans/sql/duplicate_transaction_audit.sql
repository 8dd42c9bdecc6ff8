-- Transactions on two or more distinct purchase events.
WITH e AS (
    SELECT ecommerce.transaction_id AS tid, user_pseudo_id AS u, event_timestamp AS ts,
           max(ecommerce.purchase_revenue) AS rev
    FROM shop_events
    WHERE event_name = 'purchase' AND ecommerce.transaction_id IS NOT NULL
      AND ecommerce.transaction_id <> '(not set)'
    GROUP BY 1, 2, 3
)
SELECT tid AS transaction_id, count(*) AS n_events, count(DISTINCT u) AS n_users,
       make_timestamp(min(ts)) AS first_ts, make_timestamp(max(ts)) AS last_ts,
       sum(rev) AS revenue_total
FROM e GROUP BY tid HAVING count(*) > 1
