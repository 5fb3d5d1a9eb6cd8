WITH objects AS (
    SELECT *, object_type IN ('MANAGED', 'EXTERNAL') AS is_table,
           full_name IN (SELECT full_name FROM target_objects) AS in_target,
           count(*) OVER (PARTITION BY schema_name, is_table, lower(provider)) AS format_uses
    FROM source_objects
)
SELECT schema_name,
       count(*) FILTER (object_type = 'MANAGED') AS managed_tables,
       count(*) FILTER (object_type = 'EXTERNAL') AS external_tables,
       count(*) FILTER (object_type = 'VIEW') AS view_count,
       count(*) FILTER (is_table AND lower(provider) = 'delta') AS delta_tables,
       count(*) FILTER (is_table AND len(partition_columns) > 0) AS partitioned_tables,
       coalesce(sum(len(column_defs)) FILTER (is_table), 0)::BIGINT AS column_total,
       first(lower(provider) ORDER BY format_uses DESC, lower(provider))
           FILTER (is_table AND provider IS NOT NULL) AS top_provider,
       count(*) FILTER ((is_table OR object_type = 'VIEW') AND in_target) AS objects_in_target,
       schema_name IN (SELECT full_name FROM target_objects WHERE object_type = 'SCHEMA')
           AS schema_in_target
FROM objects
GROUP BY schema_name
