WITH users AS (
    SELECT *, full_name NOT IN {{migrated_tables}} AS pending
    FROM {{object_folders}}
    WHERE side = 'source' AND is_table
)
SELECT mount_point, count(full_name) AS table_count, count(DISTINCT schema_name) AS schema_count,
       count(*) FILTER (pending) AS pending_tables, min(full_name) FILTER (pending) AS first_pending,
       pending_tables = 0 AS can_retire
FROM mounts LEFT JOIN users USING (mount_point)
GROUP BY mount_point
