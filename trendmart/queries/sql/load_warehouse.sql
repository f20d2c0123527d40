-- uses: raw_sightings=file_sightings, articles=ingest_news_files, star_rows, build_faults
SELECT table_name, date_slice, count(*) AS row_count, min(own_key) AS min_key, max(own_key) AS max_key
FROM star_rows, build_faults
WHERE faults = 0
GROUP BY table_name, date_slice
