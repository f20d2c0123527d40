-- uses: landed_documents
SELECT file_path, is_video, is_news, status,
       CASE WHEN status <> 'ok' THEN NULL WHEN json_type(root) IN ('OBJECT', 'ARRAY') THEN lower(json_type(root))
            ELSE 'scalar' END AS root_type,
       is_foreign
FROM landed_documents
