WITH requests AS MATERIALIZED (
    SELECT *, CASE WHEN isfinite(lat) AND isfinite(lon) THEN
        'https://weather.invalid/v1/forecast?latitude=' || lat || '&longitude=' || lon
        || '&current_weather=true' END AS url
    FROM poll_sites
)
SELECT s.site_id, url, f.http_status,
    if(f.fetch_id IS NULL, 'unreachable', f.fetch_error) AS fetch_error,
    coalesce(f.outcome = 'success', false) AS succeeded,
    f.time_text, f.temperature, f.windspeed
FROM requests AS s
LEFT JOIN fetches AS f ON f.lat = s.lat AND f.lon = s.lon AND isfinite(f.lat) AND isfinite(f.lon)
QUALIFY row_number() OVER (PARTITION BY s.site_id ORDER BY f.fetch_id DESC) = 1
