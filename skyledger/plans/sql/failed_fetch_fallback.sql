SELECT f.fetch_id, f.site_id, f.fetched_at, g.fetch_id AS fallback_fetch_id,
    g.time_utc, g.temperature, g.windspeed
FROM fetches AS f
LEFT JOIN (SELECT * FROM fetches WHERE plausible) AS g
    ON g.site_id = f.site_id
    AND g.fetched_at BETWEEN f.fetched_at - INTERVAL 120 MINUTE AND f.fetched_at
WHERE f.outcome != 'success'
QUALIFY row_number() OVER (PARTITION BY f.fetch_id ORDER BY g.fetched_at DESC, g.fetch_id DESC) = 1
