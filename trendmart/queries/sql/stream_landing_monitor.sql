-- uses: sightings
SELECT date_trunc('hour', landed_at) AS window_start, count(*) AS record_count,
       count(*) FILTER (coalesce(video_id, '') = '') AS missing_id_count,
       count(*) FILTER (landed_at::DATE > date_key) AS late_count,
       greatest(max(landed_at::DATE - date_key), 0)::INTEGER AS max_delay_days
FROM (SELECT DISTINCT source_order, landed_at, video_id, date_key FROM sightings)
GROUP BY window_start
