-- uses: topic_trends
SELECT topic_name, video_count, news_article_count, round(avg_engagement_rate, 4)::DECIMAL(12,4) AS avg_engagement,
       trend_score, daily_topic_rank
FROM topic_trends
WHERE date_key = DATE '2026-03-15'
