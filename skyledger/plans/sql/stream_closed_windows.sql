WITH timely AS (
    SELECT * FROM topic_events
    WHERE accepted AND record_ts >= time_utc AND record_ts < time_utc + INTERVAL 60 MINUTE
)
SELECT window_start, window_end, count(*) AS readings,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
    max(temperature) AS max_temperature, max(windspeed) AS max_windspeed
FROM timely
WHERE window_end + INTERVAL 60 MINUTE <= (SELECT max(local_time) FROM timely)
GROUP BY ALL
