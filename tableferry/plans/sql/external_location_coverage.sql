WITH roots AS (
    SELECT full_name AS root_name, nullif(rtrim(storage_location, '/'), '') AS root
    FROM target_objects
    WHERE object_type = 'LOCATION'
)
SELECT full_name, folder, count(root) > 0 AS covered,
       first(root_name ORDER BY length(root) DESC, root_name) AS location_name
FROM {{object_folders}} LEFT JOIN roots ON starts_with(folder || '/', root || '/')
WHERE side = 'source' AND is_table AND NOT starts_with(folder, 'dbfs:/')
GROUP BY full_name, folder
