-- The objects of both catalogs with their longest mount, storage path and folder.
SELECT objects.*, object_type IN ('MANAGED', 'EXTERNAL') AS is_table, mount_point,
       coalesce(replace(mount_root || storage_location[length(mounted_as) + 1:], '%20', ' '),
                storage_location) AS storage_path,
       nullif(rtrim(storage_path, '/'), '') AS folder
FROM (
    SELECT 'source' AS side, * FROM source_objects
    UNION ALL
    SELECT 'target', * FROM target_objects
) AS objects
LEFT JOIN {{mount_prefixes}} ON starts_with(storage_location, mounted_as)
QUALIFY row_number() OVER (PARTITION BY side, full_name ORDER BY length(mounted_as) DESC) = 1
