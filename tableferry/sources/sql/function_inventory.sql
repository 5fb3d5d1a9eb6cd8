WITH fields AS (
    SELECT function_id, line_no,
           regexp_extract(function_desc, '^(\w+):\s', 1) AS label,
           CASE label
               WHEN 'Body' THEN regexp_extract(function_desc, '(?s)^Body:\s+(.*)', 1)
               ELSE regexp_extract(function_desc, '^\w+:\s+([^\n]*)', 1)
           END AS fact
    FROM function_lines
), functions AS (
    SELECT function_id,
           list(label ORDER BY line_no) FILTER (fact <> '') AS labels,
           list(fact ORDER BY line_no) FILTER (fact <> '') AS facts
    FROM fields
    GROUP BY function_id
)
SELECT function_id,
       facts[list_position(labels, 'Function')] AS function_name,
       CASE WHEN list_contains(labels, 'Class') THEN 'class'
            WHEN lower(facts[list_position(labels, 'Language')]) = 'python' THEN 'python'
            WHEN facts[list_position(labels, 'Type')] = 'TABLE' THEN 'sql_table'
            ELSE 'sql_scalar' END AS kind,
       facts[list_position(labels, 'Class')] AS class_name,
       facts[list_position(labels, 'Type')] AS function_type,
       facts[list_position(labels, 'Language')] AS language_name,
       lower(facts[list_position(labels, 'Deterministic')]) = 'true' AS is_deterministic,
       facts[list_position(labels, 'Comment')] AS function_comment,
       facts[list_position(labels, 'Body')] AS body
FROM functions
