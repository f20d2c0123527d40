-- uses: sightings
SELECT *, lower(topic_name) AS topic_category FROM sightings WHERE video_id <> ''
