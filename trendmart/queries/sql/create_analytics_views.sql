-- uses: raw_sightings=file_sightings, articles=ingest_news_files
-- uses: topic_trends, top_videos, profile_recommendations, daily_load_summary
SELECT view_name, date_key, count(*) AS row_count, sum(place)::BIGINT AS rank_total,
       sum(measure)::DECIMAL(38,4) AS measure_total
FROM (
    SELECT 'vw_topic_trends', date_key, daily_topic_rank, trend_score::DECIMAL(38,4) FROM topic_trends
    UNION ALL
    SELECT 'vw_top_videos', date_key, daily_view_rank, engagement_count FROM top_videos
    UNION ALL
    SELECT 'vw_profile_recommendations', date_key, recommendation_rank, recommendation_score
    FROM profile_recommendations
    UNION ALL
    SELECT 'vw_daily_load_summary', date_key, 0, total_views FROM daily_load_summary
) AS all_views(view_name, date_key, place, measure)
GROUP BY view_name, date_key
