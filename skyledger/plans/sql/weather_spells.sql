WITH marked AS (
    SELECT *, weather_category != lag(weather_category) OVER in_order
        OR time_utc > lag(time_utc) OVER in_order + INTERVAL 60 MINUTE AS breaks
    FROM observed
    WINDOW in_order AS (PARTITION BY site_id ORDER BY time_utc)
)
SELECT site_id, min(time_utc) AS started_utc, max(time_utc) AS ended_utc, weather_category,
    count(*) AS observations, avg(temperature) AS avg_temperature, max(windspeed) AS max_windspeed
FROM (
    SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY site_id ORDER BY time_utc) AS spell
    FROM marked
)
GROUP BY site_id, spell, weather_category
