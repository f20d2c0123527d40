-- uses: video_days
SELECT d.date_key, d.topic_category, count(*) AS video_count, sum(d.view_count - p.view_count)::BIGINT AS views_gained,
       sum(d.like_count - p.like_count)::BIGINT AS likes_gained,
       sum(d.comment_count - p.comment_count)::BIGINT AS comments_gained,
       count(*) FILTER (d.view_count < p.view_count) AS falling_videos
FROM video_days d JOIN video_days p ON p.video_id = d.video_id AND p.date_key = d.date_key - 1
WHERE d.view_count > 0 AND p.view_count > 0
GROUP BY d.date_key, d.topic_category
