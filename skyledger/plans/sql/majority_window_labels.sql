WITH tallies AS (
    SELECT window_start, label, value, count(*) AS votes
    FROM (
        UNPIVOT (SELECT * FROM topic_events WHERE accepted)
        ON wind_level, day_night, weather_category INTO NAME label VALUE value
    )
    GROUP BY ALL
),
winners AS (
    SELECT window_start,
        arg_min(value, (-votes, value)) FILTER (label = 'wind_level') AS wind_level,
        arg_min(value, (-votes, value)) FILTER (label = 'day_night') AS day_night,
        arg_min(value, (-votes, value)) FILTER (label = 'weather_category') AS weather_category
    FROM tallies
    GROUP BY ALL
)
SELECT window_start, readings, w.wind_level, w.day_night, w.weather_category,
    w.wind_level != f.wind_level OR w.day_night != f.day_night
        OR w.weather_category != f.weather_category AS differs_from_first
FROM winners AS w JOIN topic_windows AS f USING (window_start)
