-- uses: observations, video_days, story_mentions, calendar
WITH debuts AS (
    SELECT min(date_key) AS date_key, arg_min(topic_category, date_key) AS topic_category
    FROM video_days
    GROUP BY video_id
), series AS (
    SELECT topic_category, date_key,
           (SELECT count(*) FROM story_mentions s WHERE s.topic_category = t.topic_category AND s.date_key = c.date_key)
               AS news,
           (SELECT count(*) FROM debuts d WHERE d.topic_category = t.topic_category AND d.date_key = c.date_key)
               AS fresh
    FROM (SELECT DISTINCT topic_category FROM observations) t, calendar c
)
SELECT a.topic_category, (b.date_key - a.date_key)::INTEGER AS lag_days, count(*)::INTEGER AS day_pairs,
       CASE WHEN min(a.news) < max(a.news) AND min(b.fresh) < max(b.fresh) THEN round(corr(a.news, b.fresh), 6) END
           AS correlation
FROM series a JOIN series b ON a.topic_category = b.topic_category AND abs(b.date_key - a.date_key) <= 3
GROUP BY a.topic_category, lag_days
