SELECT lat, lon, time_utc, count(*) AS fetches, min(fetch_id) AS first_fetch_id
FROM fetches
ANTI JOIN (SELECT lat, lon, time_utc FROM topic_events WHERE accepted) USING (lat, lon, time_utc)
WHERE accepted AND located
GROUP BY ALL
