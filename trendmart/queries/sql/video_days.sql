-- uses: observations
SELECT * FROM observations
QUALIFY row_number() OVER (PARTITION BY date_key, video_id ORDER BY view_count DESC, source_order) = 1
