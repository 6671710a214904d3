SELECT run_number, window_start, window_end, count(*) AS readings,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
    max(temperature) AS max_temperature, max(windspeed) AS max_windspeed,
    arg_min(wind_level, arrival) AS wind_level, arg_min(day_night, arrival) AS day_night,
    arg_min(weather_category, arrival) AS weather_category
FROM (
    SELECT *, if(record_ts < TIMESTAMP '2025-11-04', 1, 2) AS arrived_in,
        unnest([1, 2]) AS run_number
    FROM topic_events WHERE accepted
)
WHERE arrived_in <= run_number
GROUP BY run_number, window_start, window_end
HAVING max(arrived_in) = run_number
