-- uses: scores
SELECT date_key, profile_key, video_id, recommendation_score, recommendation_rank
FROM scores
WHERE recommendation_rank <= 3
