-- uses: topic_trends
SELECT * EXCLUDE (total_likes, total_comments)
FROM topic_trends
ORDER BY date_key DESC, daily_topic_rank, topic_name
LIMIT 100
