SELECT unnest(['table', 'console']) AS sink, * EXCLUDE (readings) FROM topic_windows
