SELECT full_name,
       CASE WHEN coalesce(target_text, '') = '' THEN 'no_source_text'
            WHEN object_type IS NULL THEN 'missing'
            WHEN object_type <> 'VIEW' THEN 'not_a_view'
            WHEN coalesce(view_text, '') = '' THEN 'no_target_text'
            WHEN view_text <> target_text THEN 'text_changed'
            ELSE 'in_sync' END AS reason,
       CASE reason WHEN 'missing' THEN 'create' WHEN 'text_changed' THEN 'replace'
                   WHEN 'in_sync' THEN 'none' ELSE 'fail' END AS action
FROM {{repoint_view_text}} LEFT JOIN target_objects USING (full_name)
