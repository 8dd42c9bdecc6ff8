-- Every distinct export row exactly once.
SELECT DISTINCT * FROM shop_events
