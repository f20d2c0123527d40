-- The mean is cut off after eleven places, which leaves rounding to ten or fewer exact.
-- uses: video_days
SELECT date_key, count(DISTINCT video_id) AS videos_loaded, count(DISTINCT channel_id) AS channels_loaded,
       count(DISTINCT topic_name) AS topics_loaded, sum(view_count)::BIGINT AS total_views,
       sum(like_count)::BIGINT AS total_likes, sum(comment_count)::BIGINT AS total_comments,
       (100000 * sum(rate_micros) // count(*))::BIGINT * 0.00000000001 AS mean
FROM video_days
GROUP BY date_key
