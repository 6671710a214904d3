SELECT * FROM stream_aggregates
