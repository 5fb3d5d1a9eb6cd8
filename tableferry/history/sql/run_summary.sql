SELECT request_id,
       count(*) FILTER (status_code = 'SUCCESS') AS succeeded,
       count(*) FILTER (status_code = 'FAILED') AS failed,
       CASE WHEN count(report_id) = 0 THEN 'not_started'
            WHEN failed > 0 THEN 'failed'
            ELSE 'no_failure' END AS outcome,
       first(source_name ORDER BY finished_at, report_id) FILTER (status_code = 'FAILED')
           AS failed_object,
       coalesce(sum(target_rows) FILTER (status_code = 'SUCCESS'), 0)::BIGINT AS rows_copied,
       count(*) FILTER (source_rows <> target_rows) AS count_mismatches,
       max(finished_at) AS last_finished
FROM migration_requests LEFT JOIN {{distinct_reports}} USING (request_id)
GROUP BY request_id
