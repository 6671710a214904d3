SELECT date_trunc('hour', record_ts) AS hour_utc, count(*) AS readings,
    avg(fetched_epoch - epoch(time_utc)) AS avg_age_seconds,
    max(fetched_epoch - epoch(time_utc)) AS max_age_seconds,
    avg(epoch(record_ts) - fetched_epoch) AS avg_wait_seconds,
    max(epoch(record_ts) - fetched_epoch) AS max_wait_seconds
FROM topic_events
WHERE accepted AND isfinite(fetched_epoch)
GROUP BY hour_utc
