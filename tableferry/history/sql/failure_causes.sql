WITH failed AS (
    SELECT *, list_filter(string_split(status_text, chr(10)),
                          lambda line: regexp_matches(line, '^[\w.]*(Error|Exception):'))[-1] AS final_error
    FROM {{distinct_reports}}
    WHERE status_code = 'FAILED'
)
SELECT coalesce(regexp_extract(final_error, '(\w+):', 1), 'unknown') AS error_class,
       nullif(regexp_extract(final_error, '^[^:]*: \[([A-Z_]+)\]', 1), '') AS error_code,
       count(*) AS failures, count(DISTINCT source_name) AS object_count,
       count(DISTINCT request_id) AS request_count, min(report_id) AS first_report_id,
       rank() OVER (ORDER BY count(*) DESC)::INT AS cause_rank
FROM failed
GROUP BY error_class, error_code
