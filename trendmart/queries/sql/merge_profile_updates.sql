-- uses: viewers
SELECT profile_id, persona, interests, preferred_topics, available_time_minutes, business_goal, updated_at, line_no,
       version_count
FROM viewers
