SELECT 'daily/' || file_path[5:] AS object_key, strlen(body) AS size_bytes, sha256(body) AS sha256
FROM landed_files
WHERE starts_with(file_path, 'raw/')
