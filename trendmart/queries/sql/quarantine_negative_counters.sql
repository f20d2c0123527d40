-- uses: observations, video_days
SELECT DISTINCT source_order AS record_id, date_key, video_id, view_count, like_count, comment_count,
       concat_ws(',', if(view_count < 0, 'view_count', NULL), if(like_count < 0, 'like_count', NULL),
                 if(comment_count < 0, 'comment_count', NULL)) AS bad_columns,
       source_order IN (SELECT source_order FROM video_days) AS reaches_fact
FROM observations
WHERE bad_columns <> ''
