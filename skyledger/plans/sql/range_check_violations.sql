SELECT record_partition, record_offset, field_name, field_value
FROM (
    UNPIVOT topic_events ON temperature, windspeed, winddirection, is_day, weathercode
    INTO NAME field_name VALUE field_value
)
WHERE NOT CASE field_name
    WHEN 'temperature' THEN field_value BETWEEN -80 AND 60
    WHEN 'windspeed' THEN field_value BETWEEN 0 AND 200
    WHEN 'winddirection' THEN field_value BETWEEN 0 AND 360
    WHEN 'is_day' THEN field_value IN (0, 1)
    ELSE field_value >= 0 END
