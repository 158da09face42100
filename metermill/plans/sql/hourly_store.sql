-- uses: stream_hourly_means
SELECT * EXCLUDE (reading_count) FROM stream_hourly_means
