-- uses: video_days, videos, dim_channel
SELECT d.date_key, d.topic_name, channel_name, video_id, v.video_title, v.published_at, v.duration_seconds,
       d.view_count, d.like_count, d.comment_count, d.engagement_rate,
       d.like_count + d.comment_count AS engagement_count,
       rank() OVER (PARTITION BY d.date_key ORDER BY d.view_count DESC) AS daily_view_rank
FROM video_days d JOIN dim_channel USING (channel_id) JOIN videos v USING (video_id)
