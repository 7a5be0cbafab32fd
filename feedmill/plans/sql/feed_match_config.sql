SELECT file_id, channel, market_id, primary_model, feed_no::INT AS feed_no, match_status
FROM matched_files
