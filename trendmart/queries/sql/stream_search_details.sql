-- uses: search_hits
SELECT DISTINCT response_id, detail_id, hit_pos, video_id,
       (epoch_us(fetched_at) - epoch_us(run_at)) // 1000000 AS wait_seconds,
       coalesce(try_cast(trunc(try_cast(regexp_extract(
           statistics.view_count, '^[\s\v\x85\pZ]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?)[\s\v\x85\pZ]*$', 1
       ) AS DOUBLE)) AS BIGINT), 0) AS view_count
FROM search_hits JOIN video_details USING (run_id, video_id)
WHERE epoch_us(fetched_at) - epoch_us(run_at) BETWEEN 0 AND 3600000000
