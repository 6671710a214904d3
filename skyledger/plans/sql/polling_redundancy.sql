SELECT site_id, count(*) AS polls, count(DISTINCT time_utc) AS readings,
    count(DISTINCT time_utc) FILTER (versions > 1) AS corrected,
    1 - count(DISTINCT time_utc) / count(*) AS repeat_share,
    min(interval_seconds) FILTER (interval_seconds > 0) AS provider_seconds,
    (SELECT if(poll_seconds > 0, poll_seconds, 60) FROM poll_sites AS s WHERE s.site_id = a.site_id)
        AS poll_seconds
FROM (
    SELECT *,
        count(DISTINCT (temperature, windspeed)) OVER (PARTITION BY site_id, time_utc) AS versions
    FROM archived WHERE accepted AND site_id IS NOT NULL
) AS a
GROUP BY site_id
