-- uses: articles, mentions
SELECT date_key, topic_category
FROM mentions
WHERE article_id IN (
    SELECT article_id FROM articles
    QUALIFY coalesce(url, '') = '' OR row_number() OVER (PARTITION BY url ORDER BY date_key, article_id) = 1
)
