-- uses: video_view_growth, video_days
WITH rising AS (
    SELECT date_key, video_id, view_count - view_gain AS previous_views, view_gain,
           round((10000000 * view_gain::HUGEINT // previous_views)::DECIMAL(28,0) * 0.0000001, 6)::DECIMAL(24,6)
               AS growth_rate
    FROM video_view_growth
    WHERE days_between = 1 AND view_gain > 0 AND previous_views >= 1000
)
SELECT date_key,
       row_number() OVER (PARTITION BY date_key ORDER BY growth_rate DESC, view_gain DESC, video_id)::INTEGER
           AS breakout_rank,
       video_id, video_title, topic_name, previous_views, view_gain, growth_rate
FROM rising JOIN video_days USING (date_key, video_id)
QUALIFY breakout_rank <= 10
