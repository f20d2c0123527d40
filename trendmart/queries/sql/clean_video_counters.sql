-- uses: sightings
SELECT source_order AS record_id, view_count, like_count, comment_count,
       like_count + comment_count AS engagement_count, engagement_rate
FROM sightings
