-- uses: scores
SELECT persona, business_goal, topic_name, video_title, duration_seconds, view_count,
       round(engagement_rate, 4)::DECIMAL(12,4) AS engagement_rate,
       round(recommendation_score, 1)::DECIMAL(18,1) AS recommendation_score, recommendation_rank
FROM scores
WHERE date_key = DATE '2026-03-15' AND recommendation_rank <= 3
