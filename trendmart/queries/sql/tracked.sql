SELECT DISTINCT regexp_replace(t.topic, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+$', '', 'g') AS spelling,
       lower(spelling) AS topic_category
FROM tracked_topics t
WHERE spelling <> ''
