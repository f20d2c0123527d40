-- Every video-day scored for every profile.
-- uses: video_days, videos, personas
WITH terms AS (
    SELECT p.*, d.date_key, d.video_id, d.topic_name, d.view_count, d.engagement_rate,
           v.video_title, v.duration_seconds, v.channel_id,
           if(list_contains(preferred_tokens, v.topic_category), 1, 0.35) AS affinity,
           if(list_contains([contains(v.topic_category, word) FOR word IN interest_tokens], true), 0.25, 0) AS boost,
           if(v.duration_seconds <= 60 * available_time_minutes::HUGEINT, 1, 0.65) AS fit
    FROM video_days d JOIN videos v USING (video_id), personas p
)
SELECT *, (affinity + boost)::DECIMAL(6,2) AS topical_affinity,
       round(45 * affinity + 15 * boost + 15 * fit + 15 * least(view_count * 0.00001, 1)
             + 10 * least(25 * engagement_rate, 1), 2)::DECIMAL(18,2) AS recommendation_score,
       rank() OVER (PARTITION BY date_key, line_no ORDER BY recommendation_score DESC) AS recommendation_rank
FROM terms
