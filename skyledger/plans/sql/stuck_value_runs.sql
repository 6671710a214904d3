WITH marked AS (
    SELECT *, temperature != lag(temperature) OVER in_order
        OR windspeed != lag(windspeed) OVER in_order AS moves
    FROM observed
    WINDOW in_order AS (PARTITION BY site_id ORDER BY time_utc)
)
SELECT site_id, min(time_utc) AS started_utc, max(time_utc) AS ended_utc,
    count(*) AS observations, temperature, windspeed
FROM (
    SELECT *, count(*) FILTER (moves) OVER (PARTITION BY site_id ORDER BY time_utc) AS run
    FROM marked
)
GROUP BY site_id, run, temperature, windspeed
HAVING observations >= 4 AND ended_utc >= started_utc + INTERVAL 60 MINUTE
