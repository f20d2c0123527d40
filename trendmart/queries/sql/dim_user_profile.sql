-- uses: personas
SELECT profile_key, profile_id, persona, interests, preferred_topics, available_time_minutes, business_goal
FROM personas
