-- uses: scores
WITH RECURSIVE queue AS MATERIALIZED (
    SELECT date_key, profile_key, video_id, duration_seconds, recommendation_score, available_time_minutes,
           row_number() OVER (PARTITION BY date_key, profile_key ORDER BY recommendation_score DESC, video_id) AS place
    FROM scores
), walk(date_key, profile_key, pick_no, place, seconds_left) AS (
    SELECT DISTINCT date_key, profile_key, 0, 0::BIGINT, 60 * available_time_minutes FROM queue
    UNION ALL
    SELECT date_key, profile_key, pick_no + 1, min(q.place), seconds_left - arg_min(duration_seconds, q.place)
    FROM walk w JOIN queue q USING (date_key, profile_key)
    WHERE q.place > w.place AND duration_seconds BETWEEN 1 AND seconds_left
    GROUP BY date_key, profile_key, pick_no, seconds_left
)
SELECT date_key, profile_key, pick_no, video_id, duration_seconds, recommendation_score, seconds_left
FROM walk JOIN queue USING (date_key, profile_key, place)
