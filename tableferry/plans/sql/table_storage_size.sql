SELECT full_name, count(below) AS file_count, coalesce(sum(size_bytes), 0)::BIGINT AS total_bytes,
       count(below) - count(size_bytes) AS unsized_files, max(modified_at) AS last_modified
FROM source_objects
LEFT JOIN (SELECT * FROM {{data_files}} WHERE side = 'source') USING (full_name)
WHERE object_type IN ('MANAGED', 'EXTERNAL')
GROUP BY full_name
