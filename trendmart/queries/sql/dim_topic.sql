-- uses: observations
SELECT row_number() OVER (ORDER BY topic_name) AS topic_key, topic_name, topic_category
FROM (SELECT DISTINCT topic_name, topic_category FROM observations)
