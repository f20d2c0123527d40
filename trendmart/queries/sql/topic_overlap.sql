-- uses: observations
WITH found AS (
    SELECT topic_category, video_id, count(*) OVER (PARTITION BY topic_category) AS size
    FROM observations
    WHERE topic_category <> 'unknown'
    GROUP BY topic_category, video_id
)
SELECT a.topic_category AS topic_a, b.topic_category AS topic_b, a.size AS videos_a, b.size AS videos_b,
       count(*) AS shared_videos, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM found a JOIN found b ON a.video_id = b.video_id AND a.topic_category < b.topic_category
GROUP BY a.topic_category, b.topic_category, a.size, b.size
