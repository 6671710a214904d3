SELECT lat, lon, count(*) AS readings, min(record_ts) AS first_seen, max(record_ts) AS last_seen,
    (SELECT min(site_id) FROM poll_sites AS s WHERE s.lat = e.lon AND s.lon = e.lat)
        AS swapped_site_id
FROM topic_events AS e ANTI JOIN poll_sites USING (lat, lon)
WHERE accepted AND located
GROUP BY lat, lon
