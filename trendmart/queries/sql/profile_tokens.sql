-- uses: profiles
SELECT line_no, 'interests' AS list_name, unnest(interest_tokens) AS token FROM profiles WHERE feed = 'audience'
UNION ALL
SELECT line_no, 'preferred_topics', unnest(preferred_tokens) FROM profiles WHERE feed = 'audience'
