-- uses: observations
WITH snapshots AS (
    SELECT date_key, count(DISTINCT source_order) FILTER (landed_at::DATE > date_key) AS late,
           max(view_count) FILTER (landed_at::DATE <= date_key) AS punctual_views, max(view_count) AS final_views
    FROM observations
    GROUP BY date_key, video_id
)
SELECT date_key, sum(late)::BIGINT AS late_records, count(punctual_views) AS videos_before,
       coalesce(sum(punctual_views), 0)::BIGINT AS views_before, count(*) AS videos_after,
       sum(final_views)::BIGINT AS views_after, sum(late) > 0 AS rewritten
FROM snapshots
GROUP BY date_key
