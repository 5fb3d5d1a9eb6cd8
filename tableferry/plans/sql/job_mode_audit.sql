SELECT job_id, workspace, creator, exported_at, settings ->> '$.name' AS job_name,
       json_array_length(settings, '$.job_clusters')::INT AS cluster_count,
       len(list_filter(
           json_extract_string(settings, '$.job_clusters[*].new_cluster.data_security_mode'),
           lambda security: security IN ('SINGLE_USER', 'LEGACY_SINGLE_USER')
       ))::INT AS single_user_count
FROM {{sources/readable_jobs}}
WHERE single_user_count > 0
