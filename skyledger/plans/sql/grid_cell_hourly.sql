SELECT cell_lat, cell_lon, hour_utc, count(*) AS sites,
    avg(site_temperature) AS avg_temperature, avg(site_windspeed) AS avg_windspeed,
    max(top_temperature) AS max_temperature, max(top_windspeed) AS max_windspeed
FROM (
    SELECT floor(lat)::INTEGER AS cell_lat, floor(lon)::INTEGER AS cell_lon,
        date_trunc('hour', time_utc) AS hour_utc, site_id,
        avg(temperature) AS site_temperature, avg(windspeed) AS site_windspeed,
        max(temperature) AS top_temperature, max(windspeed) AS top_windspeed
    FROM observed WHERE located
    GROUP BY ALL
)
GROUP BY ALL
