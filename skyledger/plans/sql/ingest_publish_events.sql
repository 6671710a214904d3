SELECT time_text, interval_seconds, temperature, windspeed, winddirection, is_day, weathercode,
    epoch_us(fetched_at) / 1e6 AS fetched_epoch, lat, lon
FROM fetches
WHERE outcome = 'success'
