-- uses: scores, dim_video, dim_topic
SELECT row_number() OVER (ORDER BY profile_key, recommendation_score DESC, date_key, video_key)
           AS fact_profile_video_recommendations_key,
       date_key, profile_key, video_key, t.topic_key, topical_affinity, recommendation_score
FROM scores JOIN dim_video USING (video_id) JOIN dim_topic t USING (topic_name)
