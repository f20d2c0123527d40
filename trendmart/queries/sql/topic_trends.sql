-- uses: stream_topic_metrics, news_topic_mentions
WITH credited AS (
    SELECT t.*, coalesce(m.news_article_count, 0) AS news_article_count
    FROM stream_topic_metrics t
    LEFT JOIN news_topic_mentions m ON m.date_key = t.date_key AND m.topic_name = lower(t.topic_name)
)
SELECT date_key, topic_name, video_count, news_article_count, total_views, total_likes, total_comments,
       avg_engagement_rate,
       (2 * video_count + 3 * news_article_count + 100 * avg_engagement_rate)::DECIMAL(18,4) AS trend_score,
       rank() OVER (PARTITION BY date_key ORDER BY trend_score DESC) AS daily_topic_rank
FROM credited
