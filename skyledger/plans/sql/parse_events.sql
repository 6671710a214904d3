SELECT record_partition, record_offset, object IS NULL AS malformed,
    time_text, interval_seconds, temperature, windspeed, winddirection, is_day, weathercode
FROM topic_events
