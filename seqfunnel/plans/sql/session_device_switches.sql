-- User sessions reporting several device categories.
SELECT user_pseudo_id, (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS ga_session_id,
       list_sort(list_distinct(list(device.category) FILTER (WHERE device.category IS NOT NULL))) AS categories
FROM shop_events
WHERE user_pseudo_id IS NOT NULL AND (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value IS NOT NULL
GROUP BY 1, 2 HAVING count(DISTINCT device.category) > 1
