-- uses: video_days
SELECT date_key, topic_name, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
       round((10 * sum(rate_micros) // count(*))::BIGINT * 0.0000001, 6)::DECIMAL(12,6) AS avg_engagement_rate
FROM video_days
GROUP BY date_key, topic_name
