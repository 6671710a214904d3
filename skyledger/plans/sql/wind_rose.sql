SELECT site_id, floor((winddirection + 11.25) / 22.5)::INTEGER % 16 AS sector, wind_level,
    count(*) AS observations, count(*) / sum(count(*)) OVER (PARTITION BY site_id) AS share,
    avg(windspeed) AS avg_windspeed
FROM observed
WHERE winddirection BETWEEN 0 AND 360 AND windspeed > 0
GROUP BY site_id, sector, wind_level
