SELECT *, coalesce(json_type(try_cast(settings_json AS JSON)) = 'OBJECT', false) AS readable
FROM job_exports
QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY exported_at DESC) = 1
