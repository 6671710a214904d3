SELECT time_text, interval_seconds, temperature, windspeed, winddirection, is_day, weathercode,
    fetched_epoch, coords IS NOT NULL AS has_location, lat, lon
FROM archived
