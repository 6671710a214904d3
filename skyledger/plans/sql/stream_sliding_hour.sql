SELECT lat, lon, opens AS window_start, opens + INTERVAL 1 HOUR AS window_end, count(*) AS readings,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
    max(temperature) AS max_temperature, max(windspeed) AS max_windspeed
FROM (
    SELECT *,
        time_bucket(INTERVAL 15 MINUTE, local_time) - to_minutes(unnest([0, 15, 30, 45])) AS opens
    FROM topic_events WHERE plausible AND located
)
GROUP BY lat, lon, opens
