SELECT window_start, window_end,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed
FROM fetches
WHERE accepted
GROUP BY ALL
ORDER BY window_start DESC
LIMIT 50
