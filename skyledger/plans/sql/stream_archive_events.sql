SELECT (SELECT coalesce(max(reading_id), 0) FROM reading_archive)
        + row_number() OVER (ORDER BY arrival) AS reading_id,
    owner_id AS site_id, time_text, interval_seconds, temperature, windspeed, winddirection, is_day,
    weathercode, fetched_epoch, lat, lon
FROM topic_events LEFT JOIN site_owners USING (lat, lon)
WHERE object IS NOT NULL
