WITH jobs AS {{sources/readable_jobs}},
tasks AS (SELECT job_id, workspace, unnest(json_extract(settings, '$.tasks[*]')) AS task FROM jobs),
entries AS (
    SELECT job_id, unnest(listed) AS entry, generate_subscripts(listed, 1) AS place
    FROM (SELECT job_id, json_extract(settings, '$.job_clusters[*]') AS listed FROM jobs)
), clusters AS (
    SELECT job_id, entry ->> 'job_cluster_key' AS cluster_key, arg_min(entry, place) AS shared
    FROM entries
    GROUP BY ALL
), placed AS (
    SELECT tasks.job_id, workspace,
           CASE WHEN (task ->> 'new_cluster') IS NOT NULL THEN 'task_cluster'
                WHEN cluster_key IS NOT NULL THEN 'job_cluster'
                WHEN (task ->> 'existing_cluster_id') IS NOT NULL THEN 'existing'
                ELSE 'unresolved' END AS cluster_kind,
           if(cluster_kind = 'task_cluster', task, shared) ->> '$.new_cluster.data_security_mode'
               AS security_mode
    FROM tasks
    LEFT JOIN clusters ON clusters.job_id = tasks.job_id AND cluster_key = (task ->> 'job_cluster_key')
)
SELECT workspace, cluster_kind, security_mode, count(*) AS task_count,
       count(DISTINCT job_id) AS job_count
FROM placed
GROUP BY ALL
