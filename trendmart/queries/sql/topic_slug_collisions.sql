-- uses: tracked
SELECT spelling AS topic,
       coalesce(nullif(trim(regexp_replace(topic_category, '[^a-z0-9_.-]+', '_', 'g'), '_'), ''), 'topic') AS slug,
       count(*) OVER (PARTITION BY slug) AS topics_on_slug
FROM tracked
