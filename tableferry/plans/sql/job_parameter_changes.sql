SELECT job_id, task_no::INT AS task_no, parameter_no::INT AS parameter_no, 'object' AS kind,
       spelled AS old_value, 'lake.' || full_name AS new_value,
       coalesce(t.object_type IN ('MANAGED', 'EXTERNAL', 'VIEW'), false) AS ready
FROM {{task_parameters}}
JOIN {{object_spellings}} ON spelling = lower(spelled)
LEFT JOIN target_objects AS t USING (full_name)
UNION ALL
SELECT job_id, task_no::INT, parameter_no::INT, 'path', spelled,
       replace(mount_root || spelled[length(mounted_as) + 1:], '%20', ' '), mounted_as IS NOT NULL
FROM {{task_parameters}} LEFT JOIN {{mount_prefixes}} ON starts_with(spelled, mounted_as)
WHERE starts_with(spelled, 'dbfs:/')
QUALIFY 1 = row_number() OVER (PARTITION BY job_id, task_no, parameter_no ORDER BY length(mounted_as) DESC)
