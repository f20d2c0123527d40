WITH flat AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_date, video_id, topic, run_timestamp_utc,
           snippet.title, snippet.channel_id, snippet.channel_title, snippet.published_at, content_details.duration,
           statistics.view_count, statistics.like_count, statistics.comment_count
    FROM video_records
), judged AS (
    SELECT landing_date, field_name, coalesce(raw, '') = '' AS is_missing,
           CASE WHEN field_name IN ('video_id', 'topic') THEN regexp_matches(raw, '[^\s\v\x85\pZ]')
                WHEN field_name LIKE '%_count' THEN
                    regexp_full_match(raw, '[\s\v\x85\pZ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v\x85\pZ]*')
                    AND try_cast(trunc(try_cast(regexp_extract(raw, '[-+.\deE]+') AS DOUBLE)) AS BIGINT) IS NOT NULL
                WHEN field_name IN ('run_timestamp_utc', 'published_at') THEN
                    regexp_full_match(raw, '\d{4}-\d\d-\d\d([T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d+)?)?'
                                           || '(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?')
                    AND try_cast(raw[:10] AS DATE) IS NOT NULL
                WHEN field_name = 'duration' THEN
                    regexp_full_match(raw, 'P(\d+D)?T?(\d+H)?(\d+M)?(\d+S)?')
                    AND list_dot_product(
                        [('0' || regexp_extract(coalesce(raw, ''), '(\d+)' || unit, 1))::DOUBLE
                         FOR unit IN ['D', 'H', 'M', 'S']],
                        [86400, 3600, 60, 1]) < 2 ** 31
                ELSE true END AS is_readable
    FROM flat UNPIVOT INCLUDE NULLS (raw FOR field_name IN (COLUMNS(* EXCLUDE (landing_date))))
)
SELECT landing_date, field_name, count(*) AS record_count, count(*) FILTER (is_missing) AS missing_count,
       count(*) FILTER (NOT is_missing AND NOT is_readable) AS unreadable_count
FROM judged
GROUP BY landing_date, field_name
