-- uses: dated_topic_trends
WITH compared AS (
    SELECT t.date_key, t.topic_category, t.trend_score, t.daily_rank,
           max(p.daily_rank) FILTER (p.date_key = t.date_key - 1) - t.daily_rank AS rank_gain,
           count(p.date_key)::INTEGER AS baseline_days,
           round(((sum(p.trend_score) * 100000)::HUGEINT // nullif(count(p.date_key), 0))::BIGINT * 0.00001, 4)
               ::DECIMAL(18,4) AS baseline_score
    FROM dated_topic_trends t
    LEFT JOIN dated_topic_trends p ON p.topic_category = t.topic_category AND t.date_key - p.date_key BETWEEN 1 AND 7
    GROUP BY t.date_key, t.topic_category, t.trend_score, t.daily_rank
)
SELECT *, baseline_days >= 3 AND baseline_score > 0 AND trend_score >= 2 * baseline_score AS is_surging
FROM compared
