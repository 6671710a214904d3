SELECT a.day_night, a.weather_category AS from_category, b.weather_category AS to_category,
    count(*) AS pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY a.day_night, a.weather_category) AS probability
FROM observed AS a
JOIN observed AS b ON b.site_id = a.site_id AND b.time_utc = a.time_utc + INTERVAL 60 MINUTE
GROUP BY a.day_night, a.weather_category, b.weather_category
