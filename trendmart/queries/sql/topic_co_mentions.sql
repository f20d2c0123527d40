-- uses: mentions
WITH found AS (SELECT topic_category, article_id, count(*) OVER (PARTITION BY topic_category) AS size FROM mentions)
SELECT a.topic_category AS topic_a, b.topic_category AS topic_b, a.size AS articles_a, b.size AS articles_b,
       count(*) AS shared_articles, count(*) * (SELECT count(*) FROM news_articles) / (a.size * b.size) AS lift
FROM found a JOIN found b ON a.article_id = b.article_id AND a.topic_category < b.topic_category
GROUP BY a.topic_category, b.topic_category, a.size, b.size
