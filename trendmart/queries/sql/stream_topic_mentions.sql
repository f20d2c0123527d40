-- uses: observations=tracked, mentions
SELECT date_key, topic_category, count(*) AS article_count, max(landed_at) AS last_landed_at
FROM mentions
GROUP BY date_key, topic_category
