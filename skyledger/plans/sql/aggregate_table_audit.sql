SELECT window_start::DATE AS local_date, count(*) AS stored_rows,
    count(DISTINCT window_start) AS windows,
    count(*) - count(DISTINCT stored) AS repeated_rows,
    count(*) FILTER ((epoch_us(window_start) % 300000000 = 0
        AND window_end = window_start + INTERVAL 5 MINUTE) IS NOT TRUE) AS bad_bounds,
    count(*) FILTER ((avg_temperature BETWEEN -80 AND 60 AND max_temperature BETWEEN -80 AND 60
        AND avg_windspeed BETWEEN 0 AND 200 AND max_windspeed BETWEEN 0 AND 200) IS NOT TRUE)
        AS bad_measures,
    count(*) FILTER ((wind_level IN ('low', 'medium', 'high') AND day_night IN ('day', 'night')
        AND weather_category IN ('clear', 'cloudy', 'fog', 'drizzle', 'rain', 'unknown'))
        IS NOT TRUE) AS bad_labels
FROM stream_aggregates AS stored
GROUP BY local_date
