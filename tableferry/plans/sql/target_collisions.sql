SELECT target_catalog || '.' || coalesce(nullif(target_schema, ''), schema_name)
           || '.' || coalesce(nullif(target_table, ''), object_name) AS target_name,
       count(DISTINCT full_name) AS source_count, count(DISTINCT request_id) AS request_count,
       min(full_name) AS first_source, max(full_name) AS last_source
FROM {{selected_objects}}
WHERE job_kind <> 'swap' AND target_catalog <> '' AND target_name IS NOT NULL
GROUP BY target_name
HAVING source_count > 1
