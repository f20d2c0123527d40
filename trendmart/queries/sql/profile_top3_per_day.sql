-- uses: scores
SELECT date_key, persona, business_goal, topic_name, video_title, duration_seconds, recommendation_score,
       recommendation_rank
FROM scores
WHERE recommendation_rank <= 3
