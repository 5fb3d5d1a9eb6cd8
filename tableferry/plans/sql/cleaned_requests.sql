SELECT *, list_distinct([nullif(trim(part, ' '), '') FOR part IN string_split(source_names, ',')])
              AS listed
FROM (
    SELECT request_id,
           lower(trim(coalesce(COLUMNS('^(job_kind|source_.*|target_(catalog|schema|table))$'), ''), ' '))
               AS '\0',
           trim(coalesce(COLUMNS('^(target_location|file_format|.*_clause)$'), ''), ' ') AS '\0'
    FROM migration_requests
)
