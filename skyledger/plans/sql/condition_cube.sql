SELECT coalesce(o.wind_level, 'all') AS wind_level, coalesce(o.day_night, 'all') AS day_night,
    coalesce(o.weather_category, 'all') AS weather_category,
    count(*) AS observations, count(DISTINCT site_id) AS sites,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
    max(temperature) AS max_temperature, max(windspeed) AS max_windspeed
FROM observed AS o
GROUP BY CUBE (o.wind_level, o.day_night, o.weather_category)
HAVING observations > 0
