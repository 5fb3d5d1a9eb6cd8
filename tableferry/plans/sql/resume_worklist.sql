WITH remaining AS (
    SELECT item.request_id, full_name,
           count(*) FILTER (report.request_id = item.request_id) > 0 AS tried,
           count(*) FILTER (report.request_id <> item.request_id AND status_code = 'SUCCESS'
                            AND command_code IS DISTINCT FROM 'DRY_RUN_SUCCESS') > 0 AS done_elsewhere
    FROM {{selected_objects}} AS item
    LEFT JOIN sync_reports AS report ON source_name = 'hive_metastore.' || full_name
    GROUP BY item.request_id, full_name
    HAVING count(*) FILTER (report.request_id = item.request_id AND status_code = 'SUCCESS') = 0
)
SELECT request_id, full_name, if(tried, 'retry', 'not_reached') AS state,
       row_number() OVER (PARTITION BY request_id ORDER BY tried DESC, full_name) AS queue_position,
       done_elsewhere
FROM remaining
