-- uses: video_days, dim_video, dim_channel, dim_topic
SELECT row_number() OVER (ORDER BY date_key, video_key) AS fact_video_daily_metrics_key, date_key, video_key,
       c.channel_key, t.topic_key, view_count, like_count, comment_count, engagement_rate
FROM video_days
JOIN dim_video USING (video_id)
JOIN dim_channel c USING (channel_id)
JOIN dim_topic t USING (topic_name)
