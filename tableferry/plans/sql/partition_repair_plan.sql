WITH partitioned AS (
    SELECT full_name, partition_columns, known_partitions, rtrim(storage_location, '/') AS folder
    FROM target_objects
    WHERE object_type = 'EXTERNAL' AND len(partition_columns) > 0
      AND lower(provider) IS DISTINCT FROM 'delta' AND folder <> ''
), files AS (
    SELECT DISTINCT full_name, partition_columns,
           string_split(file_uri[length(folder) + 2:], '/') AS segments
    FROM partitioned JOIN storage_files ON starts_with(file_uri, folder || '/')
), stored AS (
    SELECT full_name, array_to_string(segments[:-2], '/') AS partition_path, count(*) AS file_count
    FROM files
    WHERE len(segments) = len(partition_columns) + 1 AND regexp_matches(segments[-1], '^[^_.]')
      AND len(partition_columns) = len(
          list_filter(partition_columns, lambda col, place: starts_with(segments[place], col || '=')))
    GROUP BY ALL
), registered AS (
    SELECT DISTINCT full_name, unnest(known_partitions) AS partition_path FROM partitioned
)
SELECT full_name, partition_path, 'add' AS action, file_count
FROM stored ANTI JOIN registered USING (full_name, partition_path)
UNION ALL
SELECT full_name, partition_path, 'drop', 0
FROM registered ANTI JOIN stored USING (full_name, partition_path)
WHERE partition_path IS NOT NULL
