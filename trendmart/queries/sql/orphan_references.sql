-- uses: observations, video_days
WITH both_sides AS (
    SELECT true AS is_fact, date_key AS day, date_key::VARCHAR AS date_key, video_id, channel_id, topic_name
    FROM video_days
    UNION ALL
    SELECT false, date_key, date_key::VARCHAR, video_id, channel_id, topic_name
    FROM observations
    WHERE landed_at < TIMESTAMP '2026-03-09'
)
SELECT column_name, missing_value, count(*) AS fact_rows, min(day) AS first_date
FROM both_sides UNPIVOT (missing_value FOR column_name IN (date_key, video_id, channel_id, topic_name))
GROUP BY column_name, missing_value
HAVING bool_and(is_fact)
