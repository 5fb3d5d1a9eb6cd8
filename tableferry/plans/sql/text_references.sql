-- What the column sql_text of a relation named texts reads; bare names belong to its column home.
WITH scanned AS (
    SELECT reader, home,
           regexp_extract_all(lower(sql_text),
               '(?s)''(?:[^''\\]|\\.?)*''?|"(?:[^"\\]|\\.?)*"?|--[^\n]*|/\*.*?(?:\*/|$)|`[^`]*`?|\w+|.'
           ) AS tokens,
           array_to_string([if(regexp_matches(t, '^([''"]|--|/\*)'), ' ', t) FOR t IN tokens], '')
               .replace('`', '') AS code
    FROM texts
), written AS (
    SELECT reader, home, code,
           unnest(regexp_extract_all(code, '\b(?:from|join)\s+(\w+(?:\.\w+)*)', 1)) AS spelled
    FROM scanned
), completed AS (
    SELECT reader, string_split(spelled, '.') AS words,
           len(words) > 3 OR (len(words) = 3 AND words[1] <> 'hive_metastore') AS is_foreign,
           CASE WHEN is_foreign THEN spelled
                WHEN len(words) = 1 THEN coalesce(home || '.', '') || spelled
                ELSE words[-2] || '.' || words[-1] END AS referenced_name
    FROM written
    WHERE len(words) > 1 OR NOT regexp_matches(code, '\b' || spelled || '\s+as\s*\(')
)
SELECT DISTINCT reader, referenced_name,
       CASE WHEN is_foreign THEN 'FOREIGN'
            WHEN NOT contains(referenced_name, '.') THEN 'UNRESOLVED'
            ELSE coalesce(object_type, 'MISSING') END AS referenced_type
FROM completed LEFT JOIN source_objects ON full_name = referenced_name
