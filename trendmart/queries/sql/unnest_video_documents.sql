-- uses: raw_sightings=file_sightings, sightings
SELECT array_to_string(source_order.segments, '/') AS file_path, source_order.item_pos, topic_name, date_key
FROM sightings
