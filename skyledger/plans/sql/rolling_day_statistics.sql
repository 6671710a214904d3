SELECT site_id, time_utc, count(*) OVER last_day AS observations,
    min(temperature) OVER last_day AS min_temperature,
    avg(temperature) OVER last_day AS avg_temperature,
    max(temperature) OVER last_day AS max_temperature,
    max(windspeed) OVER last_day AS max_windspeed
FROM observed
WINDOW last_day AS (
    PARTITION BY site_id ORDER BY time_utc
    RANGE BETWEEN INTERVAL 1439 MINUTE PRECEDING AND CURRENT ROW
)
