SELECT full_name, job_id, workspace, creator, count(DISTINCT task_no) AS task_count
FROM {{task_parameters}} JOIN {{object_spellings}} ON spelling = lower(spelled)
WHERE object_type = 'MANAGED' AND NOT paused
GROUP BY ALL
