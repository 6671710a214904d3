SELECT lat, lon, time_utc, record_partition, record_offset, temperature, windspeed, weathercode
FROM topic_events
WHERE accepted AND located
QUALIFY row_number() OVER (PARTITION BY lat, lon, time_utc ORDER BY arrival) = 1
