SELECT regexp_extract(file_uri, '(?s)^(.*)/', 1) AS parent_path, count(*) AS file_count,
       coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes, max(modified_at) AS last_modified
FROM (SELECT DISTINCT * FROM storage_files)
ANTI JOIN (SELECT folder || '/' AS owned FROM {{object_folders}} WHERE is_table)
    ON starts_with(file_uri, owned)
GROUP BY parent_path
