WITH texts AS (SELECT *, body AS sql_text FROM {{sources/function_inventory}}),
signatures AS (
    SELECT function_id,
           string_agg(declared, ', ' ORDER BY ordinal) FILTER (section_name = 'input') AS inputs,
           string_agg(declared, ', ' ORDER BY ordinal) FILTER (section_name = 'returns') AS outputs,
           arg_min(entry_text, ordinal) FILTER (section_name = 'returns') AS first_output
    FROM (
        SELECT *, regexp_replace(entry_text, ' ''', ' COMMENT ''') AS declared
        FROM {{sources/function_signatures}}
    )
    GROUP BY function_id
), statements AS (
    SELECT function_id,
           'CREATE OR REPLACE FUNCTION lake.'
           || array_to_string(string_split(function_name, '.')[-2:], '.')
           || CASE WHEN kind = 'class' THEN ' AS ''' || class_name || '''' ELSE
               '(' || coalesce(inputs, '') || ') RETURNS '
               || if(function_type = 'TABLE', 'TABLE (' || outputs || ')', first_output)
               || coalesce(
                   ' COMMENT ''' || function_comment.replace('\', '\\').replace('''', '\''') || '''', '')
               || CASE is_deterministic
                   WHEN true THEN ' DETERMINISTIC' WHEN false THEN ' NOT DETERMINISTIC' ELSE '' END
               || if(kind = 'python',
                     ' LANGUAGE PYTHON AS $$' || chr(10) || body || chr(10) || '$$',
                     ' RETURN ' || target_text)
           END AS statement_text
    FROM {{repointed_texts}} LEFT JOIN signatures USING (function_id)
)
SELECT function_id, if(statement_text IS NULL, 'FAILED', 'SUCCESS') AS status, statement_text
FROM statements
