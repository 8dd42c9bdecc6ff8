-- Local wall-clock time and day of each event.
SELECT user_pseudo_id, make_timestamp(event_timestamp) AS event_ts, event_name,
       geo.country AS country, coalesce(z.time_zone, 'UTC') AS time_zone,
       timezone(coalesce(z.time_zone, 'UTC'), make_timestamp(event_timestamp) AT TIME ZONE 'UTC') AS local_ts,
       CAST(timezone(coalesce(z.time_zone, 'UTC'), make_timestamp(event_timestamp) AT TIME ZONE 'UTC') AS DATE) AS local_day
FROM shop_events LEFT JOIN country_zones z ON z.country = shop_events.geo.country
