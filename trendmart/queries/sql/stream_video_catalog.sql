-- uses: observations, videos
SELECT video_id, source_order AS record_id, video_title, channel_id, topic_name, published_at, duration_seconds,
       view_count, first_seen, last_seen
FROM videos
JOIN (SELECT video_id, min(date_key) AS first_seen, max(date_key) AS last_seen FROM observations GROUP BY video_id)
    USING (video_id)
