SELECT full_name, object_type,
       CASE WHEN coalesce(storage_location, '') = '' THEN 'no_location'
            WHEN mount_point IS NOT NULL THEN 'mounted'
            WHEN starts_with(storage_location, 'dbfs:/') THEN if(is_table, 'needs_copy', 'default')
            ELSE 'direct' END AS outcome,
       mount_point,
       if(outcome IN ('mounted', 'direct'), storage_path, NULL) AS resolved_location
FROM {{object_folders}}
WHERE side = 'source' AND (is_table OR object_type = 'SCHEMA')
