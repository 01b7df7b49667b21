SELECT * EXCLUDE (submission_id, received_at, as_written, total, tip) FROM feed_trips
