SELECT record_partition, record_offset, local_time, temperature, windspeed, winddirection,
    is_day, weathercode, wind_level, day_night, weather_category
FROM topic_events
WHERE accepted
