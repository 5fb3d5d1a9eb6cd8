-- The distinct visible files under the folder of each object.
SELECT side, full_name, file_uri[length(folder) + 1:] AS below, size_bytes, modified_at
FROM {{object_folders}}
JOIN (SELECT DISTINCT * FROM storage_files)
    ON file_uri >= folder || '/' AND file_uri < folder || chr(ascii('/') + 1)
WHERE NOT regexp_matches(below, '/[_.]')
