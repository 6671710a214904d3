SELECT site_id, grain, date_trunc(grain, local_time) AS period_start, count(*) AS observations,
    avg(temperature) AS avg_temperature, avg(windspeed) AS avg_windspeed,
    max(temperature) AS max_temperature, max(windspeed) AS max_windspeed
FROM (SELECT *, unnest(['hour', 'day', 'month']) AS grain FROM observed)
GROUP BY ALL
