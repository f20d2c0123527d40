-- The record feed as flat text. Counters are lists in the order views, likes, comments.
SELECT record_id AS source_order, landed_at, video_id, topic, run_timestamp_utc, snippet.title, snippet.published_at,
       snippet.channel_id, snippet.channel_title, content_details.duration, NULL::VARCHAR AS stated_seconds,
       [statistics.view_count, statistics.like_count, statistics.comment_count] AS counters
FROM video_records
