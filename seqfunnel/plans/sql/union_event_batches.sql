-- Two overlapping shard batches stacked with every row kept.
SELECT * FROM shop_events WHERE event_date <= '20231115'
UNION ALL
SELECT * FROM shop_events WHERE event_date >= '20231101'
