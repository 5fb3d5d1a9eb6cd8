SELECT request_id, full_name,
       nullif(lower(coalesce(nullif(file_format, ''), provider)), '') AS target_format,
       nullif(coalesce(nullif(options_clause, ''), array_to_string(
           [k || '=' || coalesce(table_options[k], '') FOR k IN list_sort(map_keys(table_options))], ','
       )), '') AS options_text,
       CASE WHEN partition_clause <> '' OR len(partition_columns) > 0 THEN 'partitioned'
            WHEN len(clustering_columns) > 0 THEN 'clustered'
            ELSE 'none' END AS layout_kind,
       nullif(CASE WHEN partition_clause <> '' THEN replace(partition_clause, ' ', '')
                   WHEN len(partition_columns) > 0 THEN array_to_string(partition_columns, ',')
                   ELSE array_to_string(clustering_columns, ',') END, '') AS layout_columns,
       rtrim(nullif(target_location, ''), '/') || '/' || object_name AS target_folder,
       if(target_location = '', 'MANAGED', 'EXTERNAL') AS target_type,
       table_comment
FROM {{selected_objects}}
WHERE job_kind = 'ctas'
