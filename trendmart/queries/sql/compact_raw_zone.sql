-- uses: landed_documents, ingest_video_files, ingest_news_files
SELECT feed, make_timestamp(epoch_us(landed_at))::DATE AS landing_date, count(DISTINCT file_path) AS document_count,
       count(place) AS record_count
FROM (
    SELECT 'video' AS feed, file_path, landed_at, item_pos AS place
    FROM landed_documents LEFT JOIN ingest_video_files USING (file_path)
    WHERE is_video AND status = 'ok'
    UNION ALL
    SELECT 'news', file_path, landed_at, article_pos
    FROM landed_documents LEFT JOIN ingest_news_files USING (file_path)
    WHERE is_news AND status = 'ok'
)
GROUP BY feed, landing_date
