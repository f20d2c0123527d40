-- uses: raw_sightings=all_sightings, observations
WITH per_feed AS (
    SELECT date_key, video_id, source_order AS feed, max(view_count) AS views FROM observations GROUP BY ALL
), per_video AS (
    SELECT date_key, list(feed) AS feeds, min(views) < max(views) AS differs FROM per_feed GROUP BY date_key, video_id
)
SELECT date_key, count(*) FILTER (feeds = ['records']) AS records_only,
       count(*) FILTER (feeds = ['files']) AS files_only, count(*) FILTER (len(feeds) = 2) AS in_both,
       count(*) FILTER (differs) AS views_differ
FROM per_video
GROUP BY date_key
