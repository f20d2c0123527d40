-- uses: landed_documents
WITH lists AS (
    SELECT file_path,
           [x FOR x IN json_extract(if(json_type(root) = 'ARRAY', root, root->'articles'), '$[*]')
            IF json_type(x) = 'OBJECT'] AS entries
    FROM landed_documents
    WHERE is_news
)
SELECT file_path, article_pos, coalesce(article->>'title', '') AS title,
       coalesce(article->>'description', '') AS description, coalesce(article->>'content', '') AS content,
       lower(title || ' ' || description || ' ' || content) AS search_text
FROM (SELECT file_path, unnest(entries) AS article, generate_subscripts(entries, 1) - 1 AS article_pos FROM lists)
