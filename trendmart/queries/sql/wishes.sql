-- uses: viewers
SELECT profile_id, available_time_minutes, unnest(preferred_tokens) AS token FROM viewers
