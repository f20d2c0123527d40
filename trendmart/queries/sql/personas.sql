-- uses: profiles
SELECT row_number() OVER (ORDER BY line_no) AS profile_key, * FROM profiles WHERE feed = 'personas'
