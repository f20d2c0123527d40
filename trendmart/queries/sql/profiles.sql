-- The cleaned rows of both profile feeds, with their tokens.
WITH both_feeds AS (
    SELECT 'personas' AS feed, * FROM user_profiles
    UNION ALL BY NAME
    SELECT 'audience' AS feed, * FROM audience_profiles
), split AS (
    SELECT *,
           [CASE WHEN regexp_full_match(c, '[\s\v\x85\pZ]*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?[\s\v\x85\pZ]*')
                 THEN coalesce(try_cast(trunc(try_cast(regexp_extract(c, '[-+.\deE]+') AS DOUBLE)) AS BIGINT), 0)
                 ELSE 0 END FOR c IN [profile_id, available_time_minutes]] AS n,
           [list_distinct([nullif(lower(regexp_replace(entry, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g')), '')
                           FOR entry IN regexp_split_to_array(coalesce(entries, ''), '[;,|]')])
            FOR entries IN [interests, preferred_topics]] AS tokens
    FROM both_feeds
)
SELECT feed, line_no, make_timestamp(epoch_us(updated_at)) AS updated_at, n[1] AS profile_id,
       coalesce(persona, '') AS persona, coalesce(interests, '') AS interests,
       coalesce(preferred_topics, '') AS preferred_topics, n[2] AS available_time_minutes,
       coalesce(business_goal, '') AS business_goal, tokens[1] AS interest_tokens, tokens[2] AS preferred_tokens
FROM split
