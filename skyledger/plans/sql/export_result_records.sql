SELECT strftime(window_start, '%Y-%m-%dT%H:%M:%S') AS window_start,
    strftime(window_end, '%Y-%m-%dT%H:%M:%S') AS window_end,
    if(isfinite(avg_temperature), avg_temperature, NULL) AS avg_temperature,
    if(isfinite(avg_windspeed), avg_windspeed, NULL) AS avg_windspeed
FROM stream_aggregates
