-- The partial regression theorem: take the cosine out of the sine and the temperature, regress
-- what is left, and work back.
WITH terms AS (
    SELECT site_id, temperature AS y,
        2 * pi() * (hour(time_utc) * 60 + minute(time_utc)) / 1440 AS angle,
        cos(angle) AS c, sin(angle) AS s
    FROM observed
    QUALIFY count(DISTINCT hour(time_utc)) OVER (PARTITION BY site_id) >= 12
),
partial AS (
    SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY site_id) AS s_rest FROM terms
),
with_sine AS (
    SELECT *, regr_slope(y, s_rest) OVER (PARTITION BY site_id) AS sin_weight FROM partial
),
fitted AS (
    SELECT *, regr_slope(y - sin_weight * s, c) OVER (PARTITION BY site_id) AS cos_weight,
        regr_intercept(y - sin_weight * s, c) OVER (PARTITION BY site_id) AS base_level
    FROM with_sine
)
SELECT site_id, count(*) AS observations, base_level, cos_weight, sin_weight,
    sqrt(avg((y - base_level - cos_weight * c - sin_weight * s) ^ 2)) AS rmse
FROM fitted
GROUP BY ALL
