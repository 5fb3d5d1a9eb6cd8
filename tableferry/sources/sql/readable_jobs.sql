SELECT job_id, workspace, creator, exported_at, try_cast(settings_json AS JSON) AS settings
FROM {{latest_exports}}
WHERE readable
