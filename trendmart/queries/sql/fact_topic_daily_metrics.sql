-- uses: topic_trends, dim_topic
SELECT row_number() OVER (ORDER BY date_key, trend_score DESC, topic_key) AS fact_topic_daily_metrics_key,
       date_key, topic_key, video_count, news_article_count, total_views, total_likes, total_comments,
       avg_engagement_rate, trend_score
FROM topic_trends JOIN dim_topic USING (topic_name)
