WITH texts AS (
    SELECT function_id AS reader, body AS sql_text, lower(string_split(function_name, '.')[-2]) AS home
    FROM {{sources/function_inventory}}
    WHERE kind IN ('sql_scalar', 'sql_table')
)
SELECT reader AS function_id, referenced_name, referenced_type,
       coalesce(object_type IN ('MANAGED', 'EXTERNAL', 'VIEW'), false) AS in_target
FROM {{text_references}} LEFT JOIN target_objects ON full_name = referenced_name
