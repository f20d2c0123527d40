-- uses: video_days
SELECT date_key, video_id, view_count, lag(date_key) OVER history AS previous_date,
       (date_key - previous_date)::INTEGER AS days_between, view_count - lag(view_count) OVER history AS view_gain,
       like_count - lag(like_count) OVER history AS like_gain,
       comment_count - lag(comment_count) OVER history AS comment_gain, coalesce(view_gain < 0, false) AS views_fell
FROM video_days
WHERE view_count > 0
WINDOW history AS (PARTITION BY video_id ORDER BY date_key)
