-- Events of the shards 20231101 to 20231231.
SELECT * FROM shop_events WHERE event_date BETWEEN '20231101' AND '20231231'
