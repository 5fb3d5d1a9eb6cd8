-- Every name that each view reaches, at any depth.
WITH RECURSIVE direct AS MATERIALIZED {{view_references}},
reach AS (
    SELECT * FROM direct
    UNION
    SELECT reach.view_name, direct.referenced_name, direct.referenced_type
    FROM reach JOIN direct ON direct.view_name = reach.referenced_name
)
SELECT * FROM reach
