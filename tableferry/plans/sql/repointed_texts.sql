-- Rewrites the column sql_text of a relation named texts, token by token.
SELECT *, if(sql_text = '', '', array_to_string(rewritten, '')) AS target_text
FROM (
    SELECT *,
           regexp_extract_all(sql_text,
               '(?s)''(?:[^''\\]|\\.?)*''?|"(?:[^"\\]|\\.?)*"?|--[^\n]*|/\*.*?(?:\*/|$)|`[^`]*`?|\w+|.'
           ) AS tokens,
           list_transform(tokens, lambda token, place: if(
               lower(token) IN ('hive_metastore', '`hive_metastore`')
                   AND tokens[place + 1] = '.' AND (place = 1 OR tokens[place - 1] <> '.'),
               replace(lower(token), 'hive_metastore', 'lake'), token)) AS rewritten
    FROM texts
)
