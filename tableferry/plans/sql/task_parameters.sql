WITH tasks AS (
    SELECT job_id, workspace, creator, unnest(listed) AS task, generate_subscripts(listed, 1) AS task_no,
           (settings ->> '$.schedule.pause_status') IS NOT DISTINCT FROM 'PAUSED' AS paused
    FROM (SELECT *, json_extract(settings, '$.tasks[*]') AS listed FROM {{sources/readable_jobs}})
)
SELECT * EXCLUDE (task, listed), unnest(listed) AS spelled, generate_subscripts(listed, 1) AS parameter_no
FROM (SELECT *, json_extract_string(task, '$.parameters[*]') AS listed FROM tasks)
