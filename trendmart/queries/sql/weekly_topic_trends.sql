-- uses: video_days, story_mentions
WITH last_days AS (
    SELECT *, date_trunc('week', date_key)::DATE AS week_start FROM video_days
    QUALIFY row_number() OVER (PARTITION BY video_id, week_start ORDER BY date_key DESC) = 1
), news AS (
    SELECT date_trunc('week', date_key)::DATE AS week_start, topic_category, count(*) AS stories
    FROM story_mentions
    GROUP BY ALL
), totals AS (
    SELECT week_start, topic_category, count(*) AS video_count, sum(view_count)::BIGINT AS total_views,
           round((10 * sum(rate_micros) // count(*))::BIGINT * 0.0000001, 6)::DECIMAL(12,6) AS avg_engagement_rate,
           coalesce(max(stories), 0) AS story_count
    FROM last_days LEFT JOIN news USING (week_start, topic_category)
    GROUP BY week_start, topic_category
)
SELECT *, (2 * video_count + 3 * story_count + 100 * avg_engagement_rate)::DECIMAL(18,4) AS trend_score,
       rank() OVER (PARTITION BY week_start ORDER BY trend_score DESC) AS weekly_rank
FROM totals
