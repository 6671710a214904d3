SELECT local_date, ranking,
    row_number() OVER (PARTITION BY local_date, ranking ORDER BY sign * extreme_value, site_id)
        ::INTEGER AS place,
    site_id, site_name, extreme_value
FROM (
    SELECT local_time::DATE AS local_date, site_id,
        unnest(['hottest', 'coldest', 'windiest']) AS ranking, unnest([-1, 1, -1]) AS sign,
        unnest([max(temperature), min(temperature), max(windspeed)]) AS extreme_value
    FROM observed
    GROUP BY local_date, site_id
)
LEFT JOIN poll_sites USING (site_id)
QUALIFY place <= 10
