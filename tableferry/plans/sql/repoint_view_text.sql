WITH texts AS (SELECT full_name, view_text AS sql_text FROM source_objects WHERE object_type = 'VIEW')
SELECT full_name, target_text,
       coalesce(len(list_filter(tokens, lambda token, place: token <> rewritten[place])), 0)::INT
           AS replaced
FROM {{repointed_texts}}
