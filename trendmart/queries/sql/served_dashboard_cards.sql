-- uses: daily_warehouse_run, trending_topics_today, topic_ranking_history, top_videos, top20_videos_per_day
-- uses: profile_top3_today, profile_top3_per_day, daily_load_summary
WITH cards AS (
    SELECT 'trending_topics_today' AS report_name, rank() OVER (ORDER BY daily_topic_rank) AS display_rank, *
    FROM trending_topics_today
    UNION ALL BY NAME
    SELECT 'topic_ranking_history' AS report_name, *,
           rank() OVER (ORDER BY date_key DESC, daily_topic_rank, topic_name) AS display_rank
    FROM topic_ranking_history
    UNION ALL BY NAME
    SELECT 'most_engaging_videos' AS report_name, date_key, topic_name, channel_name, video_title, view_count,
           round(v.engagement_rate, 4) AS engagement_rate, daily_view_rank,
           rank() OVER (ORDER BY round(v.engagement_rate, 4) DESC, date_key DESC, video_id) AS display_rank
    FROM top_videos v
    WHERE date_key >= DATE '2026-03-08'
    QUALIFY display_rank <= 10
    UNION ALL BY NAME
    SELECT 'top20_videos_per_day' AS report_name, *,
           rank() OVER (ORDER BY date_key DESC, daily_view_rank) AS display_rank
    FROM top20_videos_per_day
    UNION ALL BY NAME
    SELECT 'profile_top3_today' AS report_name, rank() OVER (ORDER BY persona, recommendation_rank) AS display_rank, *
    FROM profile_top3_today
    UNION ALL BY NAME
    SELECT 'profile_top3_per_day' AS report_name, *,
           rank() OVER (ORDER BY date_key DESC, persona, recommendation_rank) AS display_rank
    FROM profile_top3_per_day
    UNION ALL BY NAME
    SELECT 'latest_daily_summaries' AS report_name, * REPLACE (round(avg_engagement_rate, 4) AS avg_engagement_rate),
           rank() OVER (ORDER BY date_key DESC) AS display_rank
    FROM daily_load_summary
    QUALIFY display_rank <= 30
)
SELECT report_name, display_rank, date_key, persona, business_goal, topic_name, channel_name, video_title,
       duration_seconds, view_count, like_count, comment_count, engagement_rate::DECIMAL(12,6) AS engagement_rate,
       daily_view_rank, recommendation_score::DECIMAL(18,2) AS recommendation_score, recommendation_rank, video_count,
       news_article_count, avg_engagement, avg_engagement_rate::DECIMAL(12,6) AS avg_engagement_rate, trend_score,
       daily_topic_rank, videos_loaded, channels_loaded, topics_loaded, total_views, total_likes, total_comments
FROM cards
WHERE (SELECT bool_and(published) FROM daily_warehouse_run)
