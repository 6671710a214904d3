SELECT lat, lon, local_time, temperature, windspeed, winddirection,
    wind_level, day_night, weather_category
FROM topic_events
WHERE plausible AND located AND time_utc <= record_ts
QUALIFY row_number() OVER (PARTITION BY lat, lon ORDER BY time_utc DESC, arrival DESC) = 1
