-- uses: top_videos
SELECT * EXCLUDE (video_id, published_at, duration_seconds, engagement_count)
FROM top_videos
WHERE daily_view_rank <= 20
