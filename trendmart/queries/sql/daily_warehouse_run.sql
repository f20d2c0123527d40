-- uses: raw_sightings=file_sightings, articles=ingest_news_files, landed_documents, star_totals, build_faults
SELECT table_name, row_count, control_total,
       faults = 0 AND (SELECT coalesce(bool_or(is_video) AND bool_or(is_news), false) FROM landed_documents)
           AS published
FROM star_totals, build_faults
