-- uses: mentions
SELECT article_id, topic_category FROM mentions
