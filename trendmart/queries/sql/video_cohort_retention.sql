-- uses: video_days
WITH debuts AS (
    SELECT video_id, min(date_key) AS first_seen FROM video_days GROUP BY video_id
), chances AS (
    SELECT *, unnest(range((SELECT max(date_key) FROM video_days) - first_seen + 1))::INTEGER AS age_days FROM debuts
)
SELECT first_seen, age_days, count(date_key) AS videos_seen, count(*) AS cohort_size,
       count(date_key) / count(*) AS retention
FROM chances LEFT JOIN video_days ON video_days.video_id = chances.video_id AND date_key = first_seen + age_days
GROUP BY first_seen, age_days
