-- uses: video_days, story_mentions
WITH totals AS (
    SELECT date_key, topic_category, count(*) AS video_count,
           round((10 * sum(rate_micros) // count(*))::BIGINT * 0.0000001, 6)::DECIMAL(12,6) AS avg_engagement_rate,
           coalesce(max(stories), 0) AS story_count
    FROM video_days
    LEFT JOIN (SELECT date_key, topic_category, count(*) AS stories FROM story_mentions GROUP BY ALL)
        USING (date_key, topic_category)
    GROUP BY date_key, topic_category
)
SELECT *, (2 * video_count + 3 * story_count + 100 * avg_engagement_rate)::DECIMAL(18,4) AS trend_score,
       rank() OVER (PARTITION BY date_key ORDER BY trend_score DESC) AS daily_rank
FROM totals
