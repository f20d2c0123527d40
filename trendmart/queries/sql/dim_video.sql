-- uses: videos, dim_channel, dim_topic
SELECT row_number() OVER (ORDER BY video_title, video_id) AS video_key, video_id, video_title, published_at,
       duration_seconds, channel_key, topic_key
FROM videos JOIN dim_channel USING (channel_id) JOIN dim_topic USING (topic_name)
