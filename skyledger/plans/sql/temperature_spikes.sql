SELECT site_id, time_utc, temperature, lag(temperature) OVER in_order AS previous_temperature,
    lead(temperature) OVER in_order AS next_temperature
FROM observed
WINDOW in_order AS (PARTITION BY site_id ORDER BY time_utc)
QUALIFY lag(time_utc) OVER in_order >= time_utc - INTERVAL 60 MINUTE
    AND lead(time_utc) OVER in_order <= time_utc + INTERVAL 60 MINUTE
    AND (round(temperature - greatest(previous_temperature, next_temperature), 6) > 5
        OR round(least(previous_temperature, next_temperature) - temperature, 6) > 5)
