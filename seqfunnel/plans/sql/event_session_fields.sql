-- Session fields pulled from each event.
SELECT user_pseudo_id, make_timestamp(event_timestamp) AS event_ts, event_name,
       (list_filter(event_params, lambda p: p.key = 'ga_session_id')[1]).value.int_value AS ga_session_id, (list_filter(event_params, lambda p: p.key = 'ga_session_number')[1]).value.int_value AS ga_session_number,
       device.category AS category
FROM shop_events
