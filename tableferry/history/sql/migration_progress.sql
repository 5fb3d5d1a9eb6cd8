WITH objects AS (
    SELECT schema_name, full_name, min(finished_at)::DATE AS moved_on
    FROM source_objects AS o
    LEFT JOIN sync_reports ON source_name = 'hive_metastore.' || full_name
        AND status_code = 'SUCCESS' AND command_code IS DISTINCT FROM 'DRY_RUN_SUCCESS'
    WHERE o.object_type IN ('MANAGED', 'EXTERNAL', 'VIEW')
    GROUP BY ALL
)
SELECT schema_name, progress_day,
       count(*) FILTER (moved_on = progress_day) AS migrated,
       count(*) FILTER (moved_on <= progress_day) AS migrated_so_far,
       count(*) - migrated_so_far AS remaining
FROM (SELECT DISTINCT schema_name, moved_on AS progress_day FROM objects WHERE moved_on IS NOT NULL)
JOIN objects USING (schema_name)
GROUP BY schema_name, progress_day
