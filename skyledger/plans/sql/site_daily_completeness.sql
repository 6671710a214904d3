WITH dated AS (
    SELECT *, DATE '1970-01-01' + (floor(fetched_epoch)::BIGINT // 86400)::INTEGER AS date_utc
    FROM archived WHERE fetched_epoch BETWEEN 0 AND 4e9
)
SELECT site_id, date_utc,
    (86400 // if(poll_seconds > 0, poll_seconds, 60))::BIGINT AS expected_polls,
    count(reading_id) AS events, count(*) FILTER (accepted) AS accepted,
    count(DISTINCT time_utc) FILTER (accepted) AS distinct_times
FROM (SELECT *, unnest((SELECT list(DISTINCT date_utc) FROM dated)) AS date_utc FROM poll_sites)
LEFT JOIN dated USING (site_id, date_utc)
GROUP BY site_id, date_utc, poll_seconds
