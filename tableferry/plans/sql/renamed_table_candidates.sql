WITH unmatched AS (
    SELECT 'source' AS side, * FROM source_objects ANTI JOIN target_objects USING (full_name)
    UNION ALL
    SELECT 'target', * FROM target_objects ANTI JOIN source_objects USING (full_name)
), named AS (
    SELECT side, full_name, list_distinct([entry.col_name FOR entry IN column_defs]) AS col_names
    FROM unmatched
    WHERE object_type IN ('MANAGED', 'EXTERNAL') AND len(col_names) >= 4
)
SELECT s.full_name AS source_name, t.full_name AS target_name,
       len(list_intersect(s.col_names, t.col_names))::INT AS shared_columns,
       shared_columns / (len(s.col_names) + len(t.col_names) - shared_columns) AS similarity
FROM named AS s JOIN named AS t ON s.side < t.side
WHERE similarity >= 0.75
