WITH candidates AS (
    SELECT full_name, table_properties AS properties, unnest(['cloned', 'upgraded', 'synced']) AS verb,
           regexp_extract(table_comment, '(?s)^(Upgraded|Synced) to ([^ ]+) by ([^ ]+) at (.*?) via ',
                          ['verb', 'goal', 'author', 'moment']) AS remark
    FROM source_objects
    WHERE object_type IN ('MANAGED', 'EXTERNAL')
), stamps AS (
    SELECT full_name, verb, 'property' AS found_in, lower(properties[verb || '_to']) AS stamped_to,
           properties[verb || '_by'] AS stamped_by, properties[verb || '_at'] AS stamped_at
    FROM candidates
    WHERE stamped_to IS NOT NULL
    UNION ALL
    SELECT full_name, verb, 'comment', lower(remark.goal), remark.author, remark.moment
    FROM candidates
    WHERE properties[verb || '_to'] IS NULL AND lower(remark.verb) = verb
)
SELECT *, stamped_to IN (SELECT 'lake.' || full_name FROM {{migrated_tables}}) AS target_exists,
       stamped_to <> 'lake.' || full_name AS renamed
FROM stamps
