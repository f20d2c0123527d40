-- The items of the landed video documents as flat text, in the form of raw_sightings.
-- uses: landed_documents
WITH envelopes AS (
    SELECT *, ['null', '""', '0', '0.0', '-0.0', 'false', '[]', '{}'] AS unset,
           [x FOR x IN [root, root->'items', root->'videos', root->'data', root->'results']
            IF json_type(x) = 'ARRAY'][1] AS chosen,
           [x FOR x IN json_extract(coalesce(chosen, '[]'), '$[*]') IF json_type(x) = 'OBJECT'] AS listed,
           len([x FOR x IN json_extract(root, ['video_id', 'videoId', 'id'])
                IF NOT list_contains(unset, x::VARCHAR)]) > 0 AS has_id
    FROM landed_documents
    WHERE is_video AND NOT is_foreign
), items AS (
    SELECT * EXCLUDE (chosen, listed, entries), unnest(entries) AS item, generate_subscripts(entries, 1) - 1 AS item_pos
    FROM (
        SELECT * EXCLUDE (root), if(len(listed) = 0 AND has_id, [root], listed) AS entries,
               json_extract(root, ['topic', 'query']) AS root_topics,
               json_extract(root, ['run_timestamp_utc', 'run_timestamp']) AS run_times
        FROM envelopes
    )
), picked AS (
    SELECT *, [[x FOR x IN spellings IF NOT list_contains(unset, x::VARCHAR)][1] FOR spellings IN [
        json_extract(item, ['$.video_id', '$.videoId', '$.id']),
        list_prepend(item->'topic', root_topics),
        run_times,
        json_extract(item, ['$.title', '$.video_title', '$.snippet.title']),
        json_extract(item, ['$.published_at', '$.publishedAt', '$.snippet.publishedAt']),
        json_extract(item, ['$.channel_id', '$.channelId', '$.snippet.channelId']),
        json_extract(item, ['$.channel_title', '$.channelTitle', '$.snippet.channelTitle']),
        json_extract(item, ['$.duration', '$.contentDetails.duration']),
        json_extract(item, ['$.duration_seconds']),
        json_extract(item, ['$.view_count', '$.viewCount', '$.statistics.viewCount']),
        json_extract(item, ['$.like_count', '$.likeCount', '$.statistics.likeCount']),
        json_extract(item, ['$.comment_count', '$.commentCount', '$.statistics.commentCount'])
    ]] AS f
    FROM items
)
SELECT {'segments': string_split(file_path, '/'), 'item_pos': item_pos} AS source_order, landed_at,
       CASE WHEN json_type(f[1]) <> 'OBJECT' THEN f[1]->>'$'
            WHEN NOT list_contains(unset, (f[1]->'videoId')::VARCHAR) THEN f[1]->>'videoId' END AS video_id,
       coalesce(f[2]->>'$', regexp_replace(
           regexp_replace(replace(lower(file_name[:-6]), 'youtube', ''), '\d{4}-\d\d-\d\d', '', 'g'),
           '[-_\s\v\x85\pZ]+', ' ', 'g')) AS topic,
       f[3]->>'$' AS run_timestamp_utc, f[4]->>'$' AS title, f[5]->>'$' AS published_at, f[6]->>'$' AS channel_id,
       f[7]->>'$' AS channel_title, f[8]->>'$' AS duration,
       if(json_type(f[9]) = 'BOOLEAN', '1', f[9]->>'$') AS stated_seconds,
       [if(json_type(x) = 'BOOLEAN', '1', json_extract_string(x, '$')) FOR x IN f[10:12]] AS counters
FROM picked
