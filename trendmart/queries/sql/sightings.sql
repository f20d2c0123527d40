-- Every raw sighting cleaned, with or without a video id.
-- uses: raw_sightings
WITH split AS (
    SELECT *,
           [CASE WHEN regexp_full_match(c, '[\s\v\x85\pZ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v\x85\pZ]*')
                 THEN coalesce(try_cast(trunc(try_cast(regexp_extract(c, '[-+.\deE]+') AS DOUBLE)) AS BIGINT), 0)
                 ELSE 0 END FOR c IN list_append(counters, stated_seconds)] AS n,
           [regexp_extract(
                coalesce(t, ''),
                '^(\d{4}-\d\d-\d\d)(?:[T ]([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d)(?:\.(\d+))?)?'
                    || '(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?)?$',
                ['day', 'h', 'm', 's', 'fraction', 'sign', 'zone_h', 'zone_m']
            ) FOR t IN [run_timestamp_utc, published_at]] AS times,
           regexp_extract(coalesce(duration, ''), '^P(?:(\d+)D)?T?(?:(\d+)H)?(?:(\d+)M)?(?:(\d+)S)?$',
                          ['d', 'h', 'm', 's']) AS span
    FROM raw_sightings
), typed AS (
    SELECT *, times[2] AS p, n[2]::HUGEINT + n[3] AS engaged, abs(n[1]::HUGEINT) AS seen,
           sign(engaged) * sign(n[1]) * ((2000000 * abs(engaged) + seen) // nullif(2 * seen, 0)) AS micros
    FROM split
)
SELECT source_order, make_timestamp(epoch_us(landed_at)) AS landed_at,
       coalesce(try_cast(times[1].day AS DATE), DATE '2026-03-15') AS date_key,
       regexp_replace(video_id, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS video_id,
       coalesce(nullif(title, ''), 'Untitled video') AS video_title,
       coalesce(
           try_cast(p.day AS DATE) + to_microseconds(
               (('0' || p.h)::BIGINT * 3600 + ('0' || p.m)::BIGINT * 60 + ('0' || p.s)::BIGINT
                - (p.sign || '0' || p.zone_h)::BIGINT * 3600 - (p.sign || '0' || p.zone_m)::BIGINT * 60) * 1000000
               + rpad(p.fraction, 6, '0')::BIGINT),
           TIMESTAMP '2026-03-15 23:59:59') AS published_at,
       coalesce(nullif(channel_id, ''), 'unknown_channel') AS channel_id,
       coalesce(nullif(channel_title, ''), 'Unknown channel') AS channel_title,
       coalesce(nullif(regexp_replace(topic, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g'), ''), 'unknown') AS topic_name,
       n[1] AS view_count, n[2] AS like_count, n[3] AS comment_count,
       coalesce(
           nullif(try_cast(n[4] AS INTEGER), 0),
           try_cast(('0' || span.d)::DOUBLE * 86400 + ('0' || span.h)::DOUBLE * 3600
                    + ('0' || span.m)::DOUBLE * 60 + ('0' || span.s)::DOUBLE AS INTEGER),
           0) AS duration_seconds,
       CASE WHEN abs(micros) < 1000000000000 THEN micros ELSE 0 END::BIGINT AS rate_micros,
       (rate_micros * 0.000001)::DECIMAL(12,6) AS engagement_rate
FROM typed
