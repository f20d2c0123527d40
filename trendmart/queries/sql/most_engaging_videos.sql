-- uses: top_videos
SELECT date_key, topic_name, channel_name, video_title, view_count,
       round(v.engagement_rate, 4)::DECIMAL(12,4) AS engagement_rate, daily_view_rank
FROM top_videos v
WHERE date_key >= DATE '2026-03-08'
ORDER BY round(v.engagement_rate, 4) DESC, date_key DESC, video_id
LIMIT 10
