-- Rows per shard and days late.
SELECT event_date, (strptime(event_date, '%Y%m%d')::DATE - CAST(make_timestamp(event_timestamp) AS DATE))::INT AS lag_days, count(*) AS n_rows
FROM shop_events GROUP BY 1, 2
