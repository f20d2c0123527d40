-- uses: fact_video_daily_metrics, fact_topic_daily_metrics, fact_profile_video_recommendations
SELECT table_name, 'non_negative' AS rule, column_names, violations
FROM (
    SELECT 'fact_video_daily_metrics' AS table_name, count(CASE WHEN COLUMNS('count$|rate$') < 0 THEN 1 END)
    FROM fact_video_daily_metrics
    UNION ALL BY NAME
    SELECT 'fact_topic_daily_metrics' AS table_name,
           count(CASE WHEN COLUMNS('count$|^total|rate$|score$') < 0 THEN 1 END)
    FROM fact_topic_daily_metrics
    UNION ALL BY NAME
    SELECT 'fact_profile_video_recommendations' AS table_name,
           count(CASE WHEN COLUMNS('affinity$|score$') < 0 THEN 1 END)
    FROM fact_profile_video_recommendations
) UNPIVOT (violations FOR column_names IN (COLUMNS(* EXCLUDE (table_name))))
