-- Every article compared with every topic.
-- uses: articles, observations
SELECT articles.*, topic_category
FROM articles
JOIN (
    SELECT DISTINCT topic_category, regexp_split_to_array(topic_category, '[\s\v\x85\pZ]+') AS words FROM observations
)
  ON list_bool_and([contains(search_text, word) FOR word IN words])
