-- uses: landed_documents, unnest_video_documents
WITH compared AS (
    SELECT make_timestamp(epoch_us(landed_at))::DATE AS landing_date,
           try_cast(trunc(try_cast(root->>'video_count' AS DOUBLE)) AS BIGINT) - coalesce(items, 0) AS shortfall
    FROM landed_documents
    LEFT JOIN (SELECT file_path, count(*) AS items FROM unnest_video_documents GROUP BY file_path) USING (file_path)
    WHERE is_video
)
SELECT landing_date, count(*) AS files, count(shortfall) AS declaring_files,
       count(*) FILTER (shortfall <> 0) AS wrong_files, sum(if(shortfall > 0, shortfall, 0))::BIGINT AS missing_items,
       sum(if(shortfall < 0, -shortfall, 0))::BIGINT AS surplus_items
FROM compared
GROUP BY landing_date
