WITH used AS (
    SELECT time_bucket(INTERVAL 5 MINUTE, time_utc) AS slot,
        date_diff('minute', time_utc, max(time_utc) OVER (ORDER BY arrival)) AS lateness
    FROM topic_events WHERE accepted AND time_utc <= record_ts
)
SELECT allowed_minutes, (SELECT count(*) FROM used) AS readings,
    count(lateness) AS late_readings, count(DISTINCT slot) AS windows_affected
FROM (SELECT unnest([0, 5, 15, 60, 360, 1440]) AS allowed_minutes)
LEFT JOIN used ON lateness > allowed_minutes
GROUP BY allowed_minutes
