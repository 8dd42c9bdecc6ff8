-- One flat row per event and items entry.
SELECT event_date AS shard, user_pseudo_id, make_timestamp(event_timestamp) AS event_ts,
       CAST(make_timestamp(event_timestamp) AS DATE) AS event_day, event_name, it.item_id, it.item_name, it.price, it.quantity
FROM (SELECT *, unnest(CASE WHEN len(items) = 0 THEN [NULL] ELSE items END) AS it FROM shop_events)
