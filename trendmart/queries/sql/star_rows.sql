-- One line per row of the eight tables: its slice, its own key and its control value.
-- uses: dim_date, dim_channel, dim_topic, dim_user_profile, dim_video
-- uses: fact_video_daily_metrics, fact_topic_daily_metrics, fact_profile_video_recommendations
SELECT 'dim_date' AS table_name, 'all' AS date_slice, NULL::BIGINT AS own_key, 0::DECIMAL(38,4) AS control FROM dim_date
UNION ALL
SELECT 'dim_channel', 'all', channel_key, 0 FROM dim_channel
UNION ALL
SELECT 'dim_topic', 'all', topic_key, 0 FROM dim_topic
UNION ALL
SELECT 'dim_user_profile', 'all', profile_key, available_time_minutes FROM dim_user_profile
UNION ALL
SELECT 'dim_video', 'all', video_key, duration_seconds FROM dim_video
UNION ALL
SELECT 'fact_video_daily_metrics', date_key::VARCHAR, fact_video_daily_metrics_key, view_count
FROM fact_video_daily_metrics
UNION ALL
SELECT 'fact_topic_daily_metrics', date_key::VARCHAR, fact_topic_daily_metrics_key, trend_score
FROM fact_topic_daily_metrics
UNION ALL
SELECT 'fact_profile_video_recommendations', date_key::VARCHAR, fact_profile_video_recommendations_key,
       recommendation_score
FROM fact_profile_video_recommendations
