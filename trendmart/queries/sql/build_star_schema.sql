-- uses: raw_sightings=file_sightings, articles=ingest_news_files, dim_video, dim_channel, dim_topic
-- uses: fact_video_daily_metrics, fact_topic_daily_metrics, scores
SELECT f.*, v.video_id, video_title, strftime(published_at, '%Y-%m-%d %H:%M:%S+0000') AS published_at_text,
       channel_name, topic_name, trend_score,
       (SELECT max(recommendation_score) FROM scores s WHERE s.date_key = f.date_key AND s.video_id = v.video_id)
           AS best_score
FROM fact_video_daily_metrics f
JOIN fact_topic_daily_metrics USING (date_key, topic_key)
JOIN dim_channel USING (channel_key)
JOIN dim_topic USING (topic_key)
JOIN dim_video v USING (video_key)
