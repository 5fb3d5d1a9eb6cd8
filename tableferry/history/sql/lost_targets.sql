SELECT lower(target_name) AS target_name, finished_at, report_id, request_id, source_name
FROM sync_reports
WHERE status_code = 'SUCCESS' AND command_code IS DISTINCT FROM 'DRY_RUN_SUCCESS'
  AND starts_with(lower(target_name), 'lake.')
  AND lower(target_name) NOT IN (
      SELECT 'lake.' || full_name FROM target_objects WHERE object_type IN ('MANAGED', 'EXTERNAL', 'VIEW'))
QUALIFY 1 = row_number() OVER (PARTITION BY lower(target_name) ORDER BY finished_at DESC, report_id DESC)
