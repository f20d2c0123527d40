-- uses: raw_sightings=file_sightings, observations
SELECT array_to_string(source_order.segments, '/') AS file_path, source_order.item_pos,
       source_order.segments[-1] AS source_file, * EXCLUDE (source_order, landed_at, rate_micros, topic_category)
FROM observations
