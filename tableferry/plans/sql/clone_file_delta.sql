WITH placed AS (SELECT * FROM {{object_folders}} WHERE folder IS NOT NULL),
files AS {{data_files}},
pairs AS (
    SELECT s.full_name AS source_name, t.full_name AS target_name
    FROM placed AS s JOIN placed AS t ON 'lake.' || t.full_name = lower(s.table_properties['cloned_to'])
    WHERE s.side = 'source' AND t.side = 'target'
), matched AS (
    SELECT source_name, s.side IS NOT NULL AS in_source, s.size_bytes,
           coalesce(s.size_bytes = t.size_bytes, false) AS kept
    FROM (SELECT * FROM pairs JOIN files ON side = 'source' AND full_name = source_name) AS s
    FULL JOIN (SELECT * FROM pairs JOIN files ON side = 'target' AND full_name = target_name) AS t
        USING (source_name, below)
)
SELECT source_name, target_name, count(*) FILTER (kept) AS files_kept,
       count(*) FILTER (in_source AND NOT kept) AS files_to_copy,
       count(*) FILTER (NOT in_source) AS files_to_delete,
       coalesce(sum(size_bytes) FILTER (NOT kept), 0)::BIGINT AS bytes_to_copy
FROM pairs LEFT JOIN matched USING (source_name)
GROUP BY ALL
