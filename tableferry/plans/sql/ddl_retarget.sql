WITH statements AS (
    SELECT statement_id, createtab_stmt AS ddl,
           regexp_extract(ddl, '^CREATE TABLE ((?:\w+|`\w+`)(?:\.(?:\w+|`\w+`)){1,2}) \(', 1) AS old_name,
           'lake.' || array_to_string(string_split(replace(old_name, '`', ''), '.')[-2:], '.')
               AS target_name,
           length('CREATE TABLE ' || old_name) AS name_ends_at
    FROM create_statements
    WHERE old_name <> ''
), clauses AS (
    SELECT statement_id, next_tokens[1] AS quoted, next_ends[1] AS closes_at
    FROM {{sources/statement_tokens}}
    WHERE token = 'LOCATION'
    QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY ends_at) = 1
), locations AS (
    SELECT statement_id, closes_at, closes_at - length(quoted) + 1 AS opens_at, quoted[2:-2] AS place,
           replace(mount_root || place[length(mounted_as) + 1:], '%20', ' ') AS resolved
    FROM clauses LEFT JOIN {{mount_prefixes}} ON starts_with(quoted[2:], mounted_as)
    WHERE regexp_full_match(quoted, '(?s)''(?:[^''\\]|\\.)*''')
    QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY length(mounted_as) DESC) = 1
)
SELECT statement_id, target_name,
       CASE WHEN resolved IS NOT NULL THEN 'mounted'
            WHEN starts_with(place, 'dbfs:/') THEN 'needs_copy'
            WHEN place IS NULL THEN 'no_location'
            ELSE 'direct' END AS outcome,
       'CREATE TABLE ' || target_name || CASE outcome
           WHEN 'mounted' THEN ddl[name_ends_at + 1:opens_at] || resolved || ddl[closes_at:]
           WHEN 'needs_copy' THEN NULL
           ELSE ddl[name_ends_at + 1:] END AS target_ddl
FROM statements LEFT JOIN locations USING (statement_id)
