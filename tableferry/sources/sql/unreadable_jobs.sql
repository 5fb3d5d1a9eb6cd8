SELECT job_id, workspace, creator, exported_at,
       if(settings_json IS NULL, 'no_settings', 'invalid_json') AS problem
FROM {{latest_exports}}
WHERE NOT readable
