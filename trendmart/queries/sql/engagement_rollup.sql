-- uses: videos
WITH banded AS (
    SELECT *, CASE WHEN duration_seconds = 0 THEN 'unknown' WHEN duration_seconds < 240 THEN 'short'
                   WHEN duration_seconds <= 1200 THEN 'medium' ELSE 'long' END AS length_band
    FROM videos
)
SELECT ['topic_and_length', 'topic', 'length', 'total'][grouping(topic_category, length_band) + 1] AS grouping_level,
       topic_category, length_band, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
       list_sort(list(view_count))[(count(*) + 1) // 2] AS median_views,
       round((10 * sum(rate_micros) // count(*))::BIGINT * 0.0000001, 6)::DECIMAL(12,6) AS avg_engagement_rate
FROM banded
GROUP BY CUBE (topic_category, length_band)
HAVING count(*) > 0
