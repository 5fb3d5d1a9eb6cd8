WITH checked AS (
    SELECT request_id, unnest([
        if(job_kind NOT IN ('clone', 'ctas', 'sync', 'convert', 'swap', 'view'), 'unknown_kind', NULL),
        if(source_schema = '', 'no_source_schema', NULL),
        if(source_schema <> '' AND full_name IS NULL, 'unknown_source_schema', NULL),
        if(target_catalog = '' AND job_kind <> 'swap', 'no_target_catalog', NULL),
        if(target_schema = '' AND job_kind IN ('sync', 'convert'), 'no_target_schema', NULL),
        if(target_location = '' AND job_kind = 'swap', 'no_target_location', NULL),
        if(len(listed) = 0 AND job_kind = 'convert', 'no_source_names', NULL),
        if(target_table <> '' AND len(listed) <> 1, 'rename_needs_one_table', NULL)
    ]) AS problem, job_kind
    FROM {{cleaned_requests}}
    LEFT JOIN source_objects ON full_name = source_schema AND object_type = 'SCHEMA'
)
SELECT * FROM checked WHERE problem IS NOT NULL
