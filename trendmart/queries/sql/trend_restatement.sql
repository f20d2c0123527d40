-- uses: observations, mentions, topic_trends
WITH old_days AS (
    SELECT * FROM observations
    WHERE landed_at < TIMESTAMP '2026-03-09' AND date_key <= DATE '2026-03-08'
    QUALIFY row_number() OVER (PARTITION BY date_key, video_id ORDER BY view_count DESC, source_order) = 1
), old_news AS (
    SELECT (SELECT max(date_key) FROM old_days) AS date_key, topic_category, count(*) AS matches
    FROM mentions
    WHERE landed_at < TIMESTAMP '2026-03-09'
    GROUP BY topic_category
), old_build AS (
    SELECT date_key, topic_name, count(*) AS videos, coalesce(max(matches), 0) AS news,
           (2 * videos + 3 * news + 100 * round((10 * sum(rate_micros) // videos)::BIGINT * 0.0000001, 6))
               ::DECIMAL(18,4) AS score,
           rank() OVER (PARTITION BY date_key ORDER BY score DESC) AS place
    FROM old_days LEFT JOIN old_news USING (date_key, topic_category)
    GROUP BY date_key, topic_name
)
SELECT date_key, topic_name,
       CASE WHEN place IS NULL THEN 'added' WHEN daily_topic_rank IS NULL THEN 'removed' ELSE 'changed' END
           AS change_type,
       videos AS old_video_count, video_count AS new_video_count,
       news AS old_news_article_count, news_article_count AS new_news_article_count,
       score AS old_trend_score, trend_score AS new_trend_score, place AS old_rank, daily_topic_rank AS new_rank
FROM old_build FULL JOIN topic_trends USING (date_key, topic_name)
WHERE date_key <= DATE '2026-03-08'
  AND (videos, news, score, place) IS DISTINCT FROM (video_count, news_article_count, trend_score, daily_topic_rank)
