-- uses: create_analytics_views, build_faults, topic_trends, top_videos, profile_recommendations
WITH names(view_name, date_key, topic_count, channel_count) AS (
    SELECT 'vw_topic_trends', date_key, count(DISTINCT topic_name), NULL::BIGINT FROM topic_trends GROUP BY date_key
    UNION ALL
    SELECT 'vw_top_videos', date_key, count(DISTINCT topic_name), count(DISTINCT channel_name)
    FROM top_videos GROUP BY date_key
    UNION ALL
    SELECT 'vw_profile_recommendations', date_key, count(DISTINCT topic_name), count(DISTINCT channel_name)
    FROM profile_recommendations GROUP BY date_key
)
SELECT * FROM create_analytics_views LEFT JOIN names USING (view_name, date_key)
WHERE (SELECT faults FROM build_faults) = 0
