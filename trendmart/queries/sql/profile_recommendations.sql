-- uses: scores, dim_channel
SELECT date_key, persona, business_goal, available_time_minutes, topic_name, channel_name, video_id, video_title,
       duration_seconds, view_count, engagement_rate, topical_affinity, recommendation_score, recommendation_rank
FROM scores JOIN dim_channel USING (channel_id)
