-- uses: observations, profiles
SELECT dataset, key_text, count(*) - 1 AS surplus_rows, min(id) AS first_id, max(id) AS last_id
FROM (
    SELECT 'observations' AS dataset, date_key || '|' || video_id AS key_text, source_order AS id FROM observations
    UNION ALL
    SELECT 'articles', url, article_id FROM news_articles WHERE url <> ''
    UNION ALL
    SELECT 'audience', profile_id::VARCHAR, line_no FROM profiles WHERE feed = 'audience'
)
GROUP BY dataset, key_text
HAVING count(*) > 1
