-- uses: search_hit_details
WITH searches AS (
    SELECT response_id, collector_id, make_timestamp(epoch_us(run_at)) AS started,
           regexp_replace(topic, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS stripped
    FROM search_responses
    WHERE stripped <> ''
    QUALIFY row_number() OVER (
        PARTITION BY collector_id, started::DATE, stripped ORDER BY started DESC, response_id DESC) = 1
)
SELECT collector_id, started::DATE AS run_date, stripped AS topic,
       coalesce(nullif(trim(regexp_replace(lower(stripped), '[^a-z0-9_.-]+', '_', 'g'), '_'), ''), 'topic') AS slug,
       strftime(started, '%Y-%m-%dT%H:%M:%S+00:00') AS run_timestamp_utc, count(video_id) AS video_count,
       coalesce(string_agg(video_id, ',' ORDER BY hit_pos), '') AS video_ids
FROM searches LEFT JOIN search_hit_details USING (response_id)
GROUP BY collector_id, started, stripped
