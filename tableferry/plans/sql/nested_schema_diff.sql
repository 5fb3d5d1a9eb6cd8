WITH RECURSIVE nodes (full_name, col_name, side, field_path, route, type_text, children) AS (
    SELECT full_name, col_name, unnest(['source', 'target']), '', []::BIGINT[], '',
           [{'step': col_name, 'type_text': unnest([source_entry.data_type, target_entry.data_type])}]
    FROM {{column_pairs}}
    WHERE source_entry.data_type <> target_entry.data_type
    UNION ALL
    SELECT full_name, col_name, side, field_path || child.step, route || [place], child.type_text,
           CASE WHEN depths[-1] <> 0 OR list_min(depths) < 0 OR list_contains(parts, '') THEN NULL
                WHEN kind = 'array' AND len(parts) = 1
                    THEN [{'step': '.element', 'type_text': parts[1]}]
                WHEN kind = 'map' AND len(parts) = 2 THEN [
                    {'step': '.key', 'type_text': parts[1]}, {'step': '.value', 'type_text': parts[2]}]
                WHEN kind = 'struct'
                 AND list_bool_and([regexp_matches(p, '(?s)^[^:]+:.') FOR p IN parts]) THEN [
                    {'step': '.' || split_part(p, ':', 1), 'type_text': p[strpos(p, ':') + 1:]}
                    FOR p IN parts]
           END
    FROM (
        SELECT *,
               [len(regexp_extract_all(body[:i], '[<(]')) - len(regexp_extract_all(body[:i], '[>)]'))
                FOR i IN generate_series(1, length(body))] AS depths,
               [0] || [i FOR i IN range(1, len(depths) + 1) IF body[i] = ',' AND depths[i] = 0]
                   || [len(depths) + 1] AS cuts,
               [body[cuts[i] + 1:cuts[i + 1] - 1] FOR i IN range(1, len(cuts))] AS parts
        FROM (
            SELECT *, split_part(child.type_text, '<', 1) AS kind,
                   regexp_extract(child.type_text, '(?s)<(.*)>$', 1) AS body
            FROM (
                SELECT *, unnest(children) AS child, generate_subscripts(children, 1) AS place
                FROM nodes
            )
        )
    )
), leaves AS (
    SELECT full_name, col_name, field_path,
           first(type_text ORDER BY route) FILTER (side = 'source') AS source_type,
           first(type_text ORDER BY route) FILTER (side = 'target') AS target_type
    FROM nodes
    WHERE children IS NULL
    GROUP BY ALL
)
SELECT full_name, col_name, field_path,
       CASE WHEN target_type IS NULL THEN 'missing'
            WHEN source_type IS NULL THEN 'extra'
            ELSE 'type' END AS difference,
       source_type, target_type
FROM leaves
WHERE source_type IS DISTINCT FROM target_type
