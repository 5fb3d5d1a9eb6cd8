SELECT *
FROM {{cleaned_requests}} JOIN source_objects ON schema_name = source_schema
WHERE if(job_kind = 'view', object_type = 'VIEW', object_type IN ('MANAGED', 'EXTERNAL'))
  AND (source_names = '' OR list_contains(listed, object_name))
