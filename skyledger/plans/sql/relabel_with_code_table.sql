SELECT weather_category, coalesce(category, 'unknown') AS custom_category, count(*) AS readings,
    count(DISTINCT site_id) AS sites, count(DISTINCT weathercode) AS codes
FROM archived LEFT JOIN weather_codes USING (weathercode)
GROUP BY ALL
