WITH marked AS (
    SELECT *,
        temperature != lag(temperature) OVER in_order
            OR windspeed != lag(windspeed) OVER in_order AS moves,
        temperature - lag(temperature) OVER in_order AS rise,
        temperature - lead(temperature) OVER in_order AS fall,
        lag(time_utc) OVER in_order >= time_utc - INTERVAL 60 MINUTE
            AND lead(time_utc) OVER in_order <= time_utc + INTERVAL 60 MINUTE AS is_flanked
    FROM observed
    WINDOW in_order AS (PARTITION BY site_id ORDER BY time_utc)
),
findings AS (
    SELECT reading_id,
        CASE WHEN is_flanked
                AND (round(least(rise, fall), 6) > 5 OR round(greatest(rise, fall), 6) < -5)
                THEN 'spike'
            WHEN time_utc > min(time_utc) OVER whole_run AND count(*) OVER whole_run >= 4
                AND max(time_utc) OVER whole_run >= min(time_utc) OVER whole_run + INTERVAL 1 HOUR
                THEN 'frozen'
            ELSE 'clean' END AS finding
    FROM (
        SELECT *, count(*) FILTER (moves) OVER (PARTITION BY site_id ORDER BY time_utc) AS run
        FROM marked
    )
    WINDOW whole_run AS (PARTITION BY site_id, run)
)
SELECT reading_id, site_id, time_text, temperature, windspeed,
    CASE WHEN time_text IS NULL OR temperature IS NULL OR windspeed IS NULL THEN 'missing_field'
        WHEN time_utc IS NULL THEN 'bad_time'
        WHEN NOT plausible THEN 'out_of_range'
        WHEN site_id IS NULL THEN 'no_site'
        ELSE coalesce(finding, 'repeat') END AS verdict
FROM archived LEFT JOIN findings USING (reading_id)
