SELECT * EXCLUDE (readings) FROM topic_windows
