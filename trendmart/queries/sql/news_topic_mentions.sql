-- uses: observations, mentions
SELECT (SELECT max(date_key) FROM observations) AS date_key, topic_category AS topic_name,
       count(search_text) AS news_article_count
FROM (SELECT DISTINCT topic_category FROM observations) LEFT JOIN mentions USING (topic_category)
GROUP BY topic_category
