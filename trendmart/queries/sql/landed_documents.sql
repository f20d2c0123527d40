WITH named AS (
    SELECT file_path, landed_at, body, split_part(file_path, '/', -1) AS file_name,
           regexp_full_match(file_path, '(?s)(raw/youtube/.*|(raw|input)/.*youtube[^/]*)\.json') AS is_video,
           regexp_full_match(file_path, '(?s)(raw/news/.*|(raw|input)/.*news[^/]*)\.json') AS is_news,
           CASE WHEN NOT (is_video OR is_news) THEN 'ignored' WHEN json_valid(body) THEN 'ok' ELSE 'corrupt' END
               AS status
    FROM landed_files
)
SELECT * EXCLUDE (body), if(status = 'ok', body, 'null')::JSON AS root,
       is_video AND list_contains(json_keys(root), 'articles')
           AND NOT list_has_any(json_keys(root), ['items', 'videos', 'data', 'results']) AS is_foreign
FROM named
