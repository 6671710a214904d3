WITH reach AS (
    SELECT site_id, lat_index, lon_index,
        2 * 6371 * asin(sqrt(least(1, sin(radians(lat_index / 4 - lat) / 2) ^ 2
            + cos(radians(lat)) * cos(radians(lat_index / 4))
            * sin(radians(lon_index / 4 - lon) / 2) ^ 2))) AS km
    FROM (
        SELECT *, unnest(range(-720, 720))::INTEGER AS lon_index
        FROM (
            SELECT *, (round(lat * 4) + unnest(range(-2, 3)))::INTEGER AS lat_index
            FROM located_sites
        )
    )
    WHERE abs(lat_index) <= 359 AND km <= 30
)
SELECT lat_index, lon_index, date_utc, count(*) AS sites,
    sum(mean / greatest(km, 1) ^ 2) / sum(1 / greatest(km, 1) ^ 2) AS temperature
FROM (
    SELECT site_id, time_utc::DATE AS date_utc, avg(temperature) AS mean FROM observed GROUP BY ALL
)
JOIN reach USING (site_id)
GROUP BY ALL
