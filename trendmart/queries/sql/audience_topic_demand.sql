-- uses: wishes, todays_video_days, tracked
WITH offers AS (
    SELECT token, count(video_id) AS supply,
           bool_or(duration_seconds <= 60 * available_time_minutes::HUGEINT) AS is_served
    FROM wishes LEFT JOIN todays_video_days ON topic_category = token
    GROUP BY token, profile_id
)
SELECT token, count(*) AS viewer_count, max(supply) AS videos_today, count(*) FILTER (is_served) AS viewers_served,
       token IN (SELECT topic_category FROM tracked) AS is_tracked
FROM offers
GROUP BY token
