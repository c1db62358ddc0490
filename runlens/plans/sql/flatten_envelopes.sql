-- uses: feed_records
SELECT * EXCLUDE (feed, is_valid) FROM feed_records WHERE feed = 'hub'
