-- uses: video_days, video_view_growth, dated_topic_trends
WITH outcomes AS (
    SELECT d.date_key, topic_category, sum(view_gain) AS outcome
    FROM video_days d JOIN video_view_growth g ON g.video_id = d.video_id AND g.date_key = d.date_key + 1
    WHERE days_between = 1
    GROUP BY ALL
), cases AS (
    SELECT date_key, outcome, unnest(['trend_score', 'video_count', 'story_count', 'avg_engagement_rate']) AS predictor,
           unnest([trend_score, video_count, story_count, avg_engagement_rate]::DECIMAL(30,6)[]) AS value
    FROM dated_topic_trends JOIN outcomes USING (date_key, topic_category)
), placed AS (
    SELECT *, row_number() OVER (PARTITION BY date_key, predictor ORDER BY value) AS value_place,
           row_number() OVER (PARTITION BY date_key, predictor ORDER BY outcome) AS outcome_place
    FROM cases
), ranked AS (
    SELECT date_key, predictor, avg(value_place) OVER (PARTITION BY date_key, predictor, value) AS x,
           avg(outcome_place) OVER (PARTITION BY date_key, predictor, outcome) AS y
    FROM placed
)
SELECT date_key, predictor, count(*) AS topic_count,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 6) END AS rank_correlation
FROM ranked
GROUP BY date_key, predictor
