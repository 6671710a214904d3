SELECT lat, lon, record_ts AS last_heard,
    lead(record_ts) OVER (PARTITION BY lat, lon ORDER BY record_ts) AS resumed_at
FROM topic_events
WHERE accepted AND located
QUALIFY coalesce(resumed_at, max(record_ts) OVER ()) > last_heard + INTERVAL 120 MINUTE
