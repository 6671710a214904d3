SELECT a.site_id, a.time_utc, a.temperature, count(*) AS neighbours,
    median(b.temperature) AS neighbour_median,
    round(abs(a.temperature - neighbour_median), 6) > 5 AS suspect
FROM observed AS a
JOIN site_distances AS d ON d.site_id = a.site_id AND km <= 30
JOIN observed AS b ON b.site_id = other_id AND b.time_utc = a.time_utc
WHERE minute(a.time_utc) = 0
GROUP BY a.site_id, a.time_utc, a.temperature
HAVING neighbours >= 2
