-- uses: raw_sightings=file_sightings, articles=ingest_news_files, topic_trends
SELECT * FROM topic_trends
