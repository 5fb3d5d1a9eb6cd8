WITH chosen AS {{selected_objects}},
named AS (
    SELECT request_id, source_schema AS schema_name, unnest(listed) AS object_name
    FROM {{cleaned_requests}}
)
SELECT request_id, object_name, 'selected' AS outcome, 'hive_metastore.' || full_name AS source_name,
       if(job_kind = 'swap', 'hive_metastore', nullif(target_catalog, ''))
       || '.' || coalesce(nullif(target_schema, ''), nullif(schema_name, '')) || '.'
       || if(job_kind = 'swap', object_name || '_temporary',
             coalesce(nullif(target_table, ''), nullif(object_name, ''))) AS target_name
FROM chosen
QUALIFY row_number() OVER (PARTITION BY request_id, object_name ORDER BY full_name) = 1
UNION ALL
SELECT request_id, object_name, if(full_name IS NULL, 'not_found', 'wrong_type'), NULL, NULL
FROM named
ANTI JOIN chosen USING (request_id, object_name)
LEFT JOIN source_objects USING (schema_name, object_name)
