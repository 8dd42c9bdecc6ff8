-- All events (order not compared).
SELECT * FROM shop_events
