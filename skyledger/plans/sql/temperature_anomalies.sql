SELECT site_id, time_utc, temperature, count(*) OVER same_hour AS baseline_size,
    avg(temperature) OVER same_hour AS normal_temperature,
    stddev_samp(temperature) OVER same_hour AS spread,
    CASE WHEN baseline_size >= 5 AND count(DISTINCT temperature) OVER same_hour > 1
        THEN (temperature - normal_temperature) / spread END AS z_score
FROM observed
WINDOW same_hour AS (PARTITION BY site_id, hour(time_utc))
