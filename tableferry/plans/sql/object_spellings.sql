SELECT full_name, object_type, unnest([full_name, 'hive_metastore.' || full_name]) AS spelling
FROM source_objects
WHERE object_type IN ('MANAGED', 'EXTERNAL', 'VIEW')
