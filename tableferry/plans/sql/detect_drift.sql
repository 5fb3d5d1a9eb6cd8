SELECT full_name, t.object_type AS target_type,
       CASE WHEN t.object_type IS NULL THEN 'missing'
            WHEN t.object_type NOT IN ('MANAGED', 'EXTERNAL') THEN 'not_a_table'
            WHEN lower(s.provider) IS DISTINCT FROM lower(t.provider) THEN 'format_changed'
            WHEN coalesce(s.column_defs, []) IS DISTINCT FROM coalesce(t.column_defs, [])
                THEN 'schema_changed'
            ELSE 'in_sync' END AS reason,
       CASE WHEN reason = 'missing' THEN 'create'
            WHEN reason = 'in_sync' THEN 'none'
            WHEN t.object_type = 'EXTERNAL' THEN 'recreate'
            ELSE 'refuse' END AS action
FROM source_objects AS s LEFT JOIN target_objects AS t USING (full_name)
WHERE s.object_type IN ('MANAGED', 'EXTERNAL')
