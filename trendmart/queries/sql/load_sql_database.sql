-- uses: raw_sightings=file_sightings, articles=ingest_news_files, star_totals, build_faults
SELECT star_totals.* FROM star_totals, build_faults WHERE faults = 0
