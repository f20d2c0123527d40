-- uses: profiles
SELECT *, count(*) OVER (PARTITION BY profile_id) AS version_count
FROM profiles
WHERE feed = 'audience' AND profile_id <> 0 AND available_time_minutes >= 0
QUALIFY row_number() OVER (PARTITION BY profile_id ORDER BY updated_at DESC NULLS LAST, line_no DESC) = 1
