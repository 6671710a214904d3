WITH windy AS (
    SELECT lat, lon, time_utc, windspeed,
        time_utc > lag(time_utc) OVER (PARTITION BY lat, lon ORDER BY time_utc) + INTERVAL 1 HOUR
            AS after_gap
    FROM topic_events WHERE plausible AND located AND windspeed >= 15
)
SELECT lat, lon, min(time_utc) AS started_utc, max(time_utc) AS ended_utc,
    count(*) AS readings, max(windspeed) AS max_windspeed
FROM (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY lat, lon ORDER BY time_utc) AS episode
    FROM windy
)
GROUP BY lat, lon, episode
