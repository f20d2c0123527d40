-- uses: observations, topic_overlap
WITH RECURSIVE links AS (
    SELECT unnest([topic_a, topic_b]) AS near, unnest([topic_b, topic_a]) AS far
    FROM topic_overlap
    WHERE shared_videos >= 2 AND 50 * shared_videos >= videos_a + videos_b - shared_videos
), reachable(topic_category, relative) AS (
    SELECT DISTINCT topic_category, topic_category FROM observations WHERE topic_category <> 'unknown'
    UNION
    SELECT topic_category, far FROM reachable JOIN links ON near = relative
)
SELECT topic_category, min(relative) AS family_name, count(*) AS family_size,
       (SELECT count(*) FROM links WHERE near = topic_category) AS link_count
FROM reachable
GROUP BY topic_category
