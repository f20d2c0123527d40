-- uses: observations
SELECT * FROM observations
WHERE date_key = DATE '2026-03-15'
QUALIFY row_number() OVER (PARTITION BY video_id ORDER BY view_count DESC, source_order) = 1
