WITH lines AS (
    SELECT DISTINCT *, col_name = '' OR starts_with(col_name, '#') AS is_heading
    FROM describe_lines
    WHERE col_name <> '# col_name'
), sectioned AS (
    SELECT *, count(*) FILTER (is_heading) OVER (PARTITION BY describe_id ORDER BY line_no) AS part
    FROM lines
), entries AS (
    SELECT *, row_number() OVER (PARTITION BY describe_id, part ORDER BY line_no)::INT AS ordinal
    FROM sectioned
    WHERE NOT is_heading
), first_headings AS (
    SELECT describe_id, col_name AS heading, min(part) AS part
    FROM sectioned
    WHERE is_heading
    GROUP BY ALL
), roles AS (
    SELECT describe_id, col_name,
           min(ordinal) FILTER (heading = '# Partition Information') AS partition_ordinal,
           min(ordinal) FILTER (heading = '# Clustering Information') AS clustering_ordinal
    FROM entries JOIN first_headings USING (describe_id, part)
    GROUP BY ALL
)
SELECT describe_id, ordinal, col_name, data_type, col_comment, partition_ordinal, clustering_ordinal
FROM entries LEFT JOIN roles USING (describe_id, col_name)
WHERE part = 0
