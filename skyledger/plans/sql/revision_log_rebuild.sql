SELECT DISTINCT ON (trigger_start, window_start)
    trigger_start, window_start, window_end, count(*) OVER so_far AS readings,
    avg(temperature) OVER so_far AS avg_temperature, avg(windspeed) OVER so_far AS avg_windspeed,
    max(temperature) OVER so_far AS max_temperature, max(windspeed) OVER so_far AS max_windspeed,
    arg_min(wind_level, arrival) OVER so_far AS wind_level,
    arg_min(day_night, arrival) OVER so_far AS day_night,
    arg_min(weather_category, arrival) OVER so_far AS weather_category
FROM (
    SELECT *, time_bucket(INTERVAL 20 SECOND, record_ts) AS trigger_start
    FROM topic_events WHERE accepted
)
WINDOW so_far AS (PARTITION BY window_start ORDER BY trigger_start)
