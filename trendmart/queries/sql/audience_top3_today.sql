-- uses: personas=viewers, video_days=todays_video_days, scores
SELECT profile_id,
       row_number() OVER (PARTITION BY profile_id ORDER BY recommendation_score DESC, video_id)::INTEGER AS pick_no,
       video_id, topical_affinity, recommendation_score
FROM scores
QUALIFY pick_no <= 3
