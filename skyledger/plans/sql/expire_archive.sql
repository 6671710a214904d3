SELECT if(fetched_epoch < epoch(TIMESTAMP '2025-10-27'), 'expired', 'kept') AS tier,
    site_id, local_time::DATE AS local_date, count(*) AS events,
    count(*) FILTER (a.plausible) AS plausible,
    avg(temperature) FILTER (a.plausible) AS avg_temperature,
    avg(windspeed) FILTER (a.plausible) AS avg_windspeed,
    max(temperature) FILTER (a.plausible) AS max_temperature,
    max(windspeed) FILTER (a.plausible) AS max_windspeed
FROM archived AS a
GROUP BY ALL
