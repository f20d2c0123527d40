-- uses: observations
WITH members AS (
    SELECT unnest(['channel', 'topic', 'video']) AS dimension_name,
           unnest([channel_id, topic_name, video_id]) AS natural_key, date_trunc('week', landed_at)::DATE AS batch
    FROM observations
)
SELECT dimension_name, natural_key,
       row_number() OVER (PARTITION BY dimension_name ORDER BY min(batch), natural_key) AS surrogate_key,
       min(batch) AS first_batch
FROM members
GROUP BY dimension_name, natural_key
