SELECT response_id, run_id, run_at, topic, hits[place + 1].id.video_id AS video_id, min(place)::INTEGER AS hit_pos
FROM search_responses, range(10) places(place)
WHERE video_id <> ''
GROUP BY ALL
