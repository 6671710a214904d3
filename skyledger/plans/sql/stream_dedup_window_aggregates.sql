SELECT window_start, window_end, count(*) AS readings,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
    max(temperature) AS max_temperature, max(windspeed) AS max_windspeed
FROM (
    SELECT * FROM topic_events WHERE plausible AND located
    QUALIFY row_number() OVER (PARTITION BY lat, lon, time_utc ORDER BY arrival) = 1
)
GROUP BY ALL
