-- Events of the shards starting with 202311.
SELECT * FROM shop_events WHERE starts_with(event_date, '202311')
