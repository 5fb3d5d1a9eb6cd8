WITH statements AS (
    SELECT statement_id, replace(createtab_stmt, chr(10), ' ') AS flat,
           regexp_extract(flat, '^CREATE (TABLE|VIEW) ((?:`[^`]*`|[^\s()`''])+) \(', ['kind', 'name'])
               AS head
    FROM create_statements
), words AS (
    SELECT statement_id, ends_at, (next_tokens[1] = 'BY')::INT AS skip,
           token || if(skip = 1, ' BY', '') AS clause,
           CASE WHEN token = '(' AND next_tokens[1] = ')'
                    THEN trim(flat[ends_at + 1:next_ends[1] - 1], ' ')
                WHEN token = 'USING' THEN nullif(regexp_extract(next_tokens[1], '^\w+'), '')
                WHEN token IN ('COMMENT', 'LOCATION') THEN if(
                    regexp_full_match(next_tokens[1], '(?s)''(?:[^''\\]|\\.)*'''),
                    regexp_replace(next_tokens[1][2:-2], '(?s)\\(.)', '\1', 'g').replace(chr(10), ' '),
                    NULL)
                WHEN next_tokens[skip + 1:skip + 2] = ['(', ')']
                    THEN trim(flat[next_ends[skip + 1] + 1:next_ends[skip + 2] - 1], ' ')
           END AS content
    FROM {{statement_tokens}} JOIN statements USING (statement_id)
    WHERE head.kind <> ''
    QUALIFY count(*) FILTER (token = 'AS') OVER (PARTITION BY statement_id ORDER BY ends_at) = 0
), found AS (
    SELECT statement_id, list(clause ORDER BY ends_at) AS clauses,
           list(content ORDER BY ends_at) AS contents
    FROM words
    GROUP BY statement_id
    HAVING contents[list_position(clauses, '(')] IS NOT NULL
)
SELECT statement_id,
       clauses IS NOT NULL AS readable,
       if(readable, head.kind, NULL) AS object_kind,
       if(readable, replace(head.name, '`', ''), NULL) AS object_name,
       contents[list_position(clauses, 'USING')] AS provider,
       contents[list_position(clauses, '(')] AS column_list,
       contents[list_position(clauses, 'PARTITIONED BY')] AS partitioned_by,
       contents[list_position(clauses, 'CLUSTER BY')] AS cluster_by,
       contents[list_position(clauses, 'OPTIONS')] AS options_text,
       contents[list_position(clauses, 'TBLPROPERTIES')] AS properties_text,
       contents[list_position(clauses, 'COMMENT')] AS table_comment,
       contents[list_position(clauses, 'LOCATION')] AS storage_location
FROM statements LEFT JOIN found USING (statement_id)
