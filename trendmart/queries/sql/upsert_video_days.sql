-- uses: observations, video_days
SELECT date_key, video_id, source_order AS record_id, channel_id, topic_name, view_count, like_count, comment_count,
       engagement_rate, date_trunc('week', first_landing)::DATE AS first_batch,
       date_trunc('week', landed_at)::DATE AS changed_batch
FROM video_days
JOIN (SELECT date_key, video_id, min(landed_at) AS first_landing FROM observations GROUP BY ALL)
    USING (date_key, video_id)
