WITH judged AS (
    SELECT s.full_name, s.folder,
           CASE WHEN coalesce(s.storage_location, '') = '' THEN 'no_location'
                WHEN starts_with(s.storage_location, 'dbfs:/') AND mount_point IS NULL THEN 'needs_copy'
                WHEN s.object_type = 'MANAGED' THEN 'convert_first'
                WHEN s.schema_name NOT IN (
                    SELECT full_name FROM target_objects WHERE object_type = 'SCHEMA'
                ) THEN 'schema_missing'
                WHEN t.object_type <> 'EXTERNAL' THEN 'name_taken'
                WHEN t.object_type = 'EXTERNAL' THEN 'registered'
                ELSE 'ready' END AS verdict
    FROM {{object_folders}} AS s LEFT JOIN target_objects AS t USING (full_name)
    WHERE side = 'source' AND is_table
)
SELECT full_name, verdict, if(verdict IN ('registered', 'ready'), 'SUCCESS', 'FAILED') AS status,
       coalesce(sum(size_bytes), 0)::BIGINT AS bytes_to_move
FROM judged
LEFT JOIN (SELECT DISTINCT * FROM storage_files)
    ON verdict = 'needs_copy' AND starts_with(file_uri, folder || '/')
GROUP BY ALL
