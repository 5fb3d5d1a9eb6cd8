WITH lines AS (
    SELECT *, min(line_no) FILTER (col_name = '# Detailed Table Information')
                  OVER (PARTITION BY describe_id) AS details_at
    FROM describe_lines
), objects AS (
    SELECT describe_id,
           list(col_name ORDER BY line_no) FILTER (line_no > details_at) AS labels,
           list(data_type ORDER BY line_no) FILTER (line_no > details_at) AS facts,
           bool_or(line_no < details_at AND col_name = '# Partition Information') AS is_partitioned
    FROM lines
    GROUP BY describe_id
)
SELECT describe_id,
       facts[list_position(labels, 'Catalog')] AS catalog_name,
       facts[list_position(labels, 'Database')] AS schema_name,
       facts[list_position(labels, 'Table')] AS object_name,
       upper(facts[list_position(labels, 'Type')]) AS object_type,
       lower(facts[list_position(labels, 'Provider')]) AS provider,
       facts[list_position(labels, 'Location')] AS storage_location,
       facts[list_position(labels, 'Comment')] AS table_comment,
       facts[list_position(labels, 'View Text')] AS view_text,
       is_partitioned
FROM objects
WHERE object_name IS NOT NULL AND object_type IS NOT NULL
