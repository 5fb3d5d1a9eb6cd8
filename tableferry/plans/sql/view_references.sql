WITH texts AS (
    SELECT full_name AS reader, view_text AS sql_text, coalesce(view_namespace, schema_name) AS home
    FROM source_objects
    WHERE object_type = 'VIEW'
)
SELECT reader AS view_name, referenced_name, referenced_type FROM {{text_references}}
