WITH needs AS (
    SELECT view_name AS full_name, referenced_name,
           referenced_type IN ('MANAGED', 'EXTERNAL') AS is_table,
           referenced_type = 'MISSING' AS is_unknown,
           is_table AND referenced_name NOT IN {{migrated_tables}} AS is_unmigrated
    FROM {{view_reach}}
)
SELECT full_name, count(*) FILTER (is_table) AS base_tables,
       count(*) FILTER (is_unmigrated) AS unmigrated_tables,
       count(*) FILTER (is_unknown) AS unknown_names,
       min(referenced_name) FILTER (is_unmigrated OR is_unknown) AS first_blocker,
       first_blocker IS NULL AS tables_ready
FROM source_objects LEFT JOIN needs USING (full_name)
WHERE object_type = 'VIEW'
GROUP BY full_name
