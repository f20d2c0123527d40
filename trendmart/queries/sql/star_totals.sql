-- uses: star_rows
SELECT table_name, load_order, count(control) AS row_count, coalesce(sum(control), 0)::DECIMAL(38,4) AS control_total
FROM (
    VALUES ('dim_date', 1), ('dim_channel', 2), ('dim_topic', 3), ('dim_user_profile', 4), ('dim_video', 5),
           ('fact_video_daily_metrics', 6), ('fact_topic_daily_metrics', 7), ('fact_profile_video_recommendations', 8)
) AS star(table_name, load_order)
LEFT JOIN star_rows USING (table_name)
GROUP BY table_name, load_order
