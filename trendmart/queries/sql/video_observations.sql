-- uses: observations
SELECT source_order AS record_id, * EXCLUDE (source_order, landed_at, rate_micros, topic_category) FROM observations
