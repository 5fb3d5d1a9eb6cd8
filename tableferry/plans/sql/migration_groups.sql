WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([view_name, referenced_name]) AS here, unnest([referenced_name, view_name]) AS there
    FROM {{view_references}}
    WHERE referenced_type IN ('MANAGED', 'EXTERNAL', 'VIEW')
), spread (full_name, label) AS (
    SELECT full_name, full_name FROM source_objects WHERE object_type IN ('MANAGED', 'EXTERNAL', 'VIEW')
    UNION
    SELECT there, label FROM spread JOIN links ON here = full_name WHERE label < there
), members AS (
    SELECT full_name, schema_name, min(label) AS group_name
    FROM spread JOIN source_objects USING (full_name)
    GROUP BY ALL
)
SELECT full_name, group_name, count(*) OVER together AS group_size,
       count(DISTINCT schema_name) OVER together AS group_schemas
FROM members
WINDOW together AS (PARTITION BY group_name)
