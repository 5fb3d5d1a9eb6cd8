WITH placed AS MATERIALIZED (SELECT * FROM {{object_folders}} WHERE is_table),
jobs AS MATERIALIZED (
    SELECT DISTINCT full_name, job_id
    FROM {{task_parameters}} JOIN {{object_spellings}} ON spelling = lower(spelled)
    WHERE NOT paused
), routines AS MATERIALIZED (
    SELECT DISTINCT function_id, coalesce(full_name, referenced_name) AS full_name
    FROM {{function_references}}
    LEFT JOIN source_objects ON referenced_type = 'UNRESOLVED' AND lower(object_name) = referenced_name
), stray_reads AS MATERIALIZED (
    WITH texts AS (
        SELECT full_name AS reader, coalesce(view_namespace, schema_name) AS home,
               lower(view_text).replace('hive_metastore', 'old_catalog') AS sql_text
        FROM target_objects WHERE object_type = 'VIEW'
    )
    SELECT referenced_name[13:] AS full_name FROM {{text_references}}
    WHERE starts_with(referenced_name, 'old_catalog.')
), used AS MATERIALIZED (
    SELECT full_name FROM {{view_drift}} WHERE reason <> 'in_sync'
    UNION SELECT full_name FROM jobs
    UNION SELECT full_name FROM routines
    UNION SELECT full_name FROM stray_reads
), readers AS MATERIALIZED (
    SELECT referenced_name AS full_name FROM {{view_references}}
    WHERE view_name IN (
        SELECT full_name FROM used
        UNION SELECT referenced_name FROM {{view_reach}} WHERE view_name IN (FROM used))
    UNION ALL SELECT full_name FROM stray_reads
)
SELECT *, target_state = 'in_sync'
          AND waiting_views + reading_functions + running_jobs + endangered_tables = 0 AS can_drop
FROM (
    SELECT full_name, reason AS target_state,
           (SELECT count(*) FROM readers WHERE readers.full_name = own.full_name) AS waiting_views,
           (SELECT count(*) FROM routines WHERE routines.full_name = own.full_name) AS reading_functions,
           (SELECT count(*) FROM jobs WHERE jobs.full_name = own.full_name) AS running_jobs,
           (SELECT count(*) FROM placed AS other
            WHERE own.object_type = 'MANAGED' AND starts_with(other.folder || '/', own.folder || '/')
              AND (other.side = 'target' OR other.full_name <> own.full_name)) AS endangered_tables
    FROM placed AS own JOIN {{detect_drift}} USING (full_name)
    WHERE side = 'source'
)
