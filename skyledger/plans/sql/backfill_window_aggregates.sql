SELECT window_start::DATE AS local_date, * FROM archive_windows
