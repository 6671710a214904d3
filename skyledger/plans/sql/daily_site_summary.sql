SELECT site_id, wall_clock::DATE AS local_date, zone_used, count(*) AS observations,
    min(temperature) AS min_temperature, avg(temperature) AS avg_temperature,
    max(temperature) AS max_temperature,
    avg(windspeed) AS avg_windspeed, max(windspeed) AS max_windspeed,
    first(wall_clock ORDER BY temperature DESC, time_utc) AS warmest_local
FROM (
    SELECT site_id, time_utc, temperature, windspeed,
        coalesce(z.name, 'Asia/Ho_Chi_Minh') AS zone_used,
        timezone(zone_used, timezone('UTC', time_utc)) AS wall_clock
    FROM observed
    LEFT JOIN poll_sites USING (site_id)
    LEFT JOIN pg_timezone_names() AS z ON z.name = time_zone
)
GROUP BY ALL
