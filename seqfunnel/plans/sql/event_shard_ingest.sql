-- Good rows of the export, each distinct row once.
SELECT DISTINCT * FROM shop_events
WHERE user_pseudo_id IS NOT NULL AND event_timestamp IS NOT NULL
  AND event_name IS NOT NULL AND event_name <> ''
