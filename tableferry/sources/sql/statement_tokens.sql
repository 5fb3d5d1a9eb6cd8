-- The tokens outside parentheses, the outermost parentheses included, with where each one ends.
WITH listed AS (
    SELECT statement_id,
           regexp_extract_all(createtab_stmt, '(?s)''(?:[^''\\]|\\.?)*''?|`[^`]*`?|\w+|\s+|.') AS tokens
    FROM create_statements
), tokens AS (
    SELECT statement_id, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS place
    FROM listed
), placed AS (
    SELECT *, (sum(length(token)) OVER so_far)::BIGINT AS ends_at,
           sum((token = '(')::INT - (token = ')')::INT) OVER so_far - (token = '(')::INT AS depth
    FROM tokens
    WINDOW so_far AS (PARTITION BY statement_id ORDER BY place)
)
SELECT statement_id, token, ends_at,
       list(token) OVER ahead AS next_tokens, list(ends_at) OVER ahead AS next_ends
FROM placed
WHERE depth = 0 AND NOT regexp_matches(token, '^\s')
WINDOW ahead AS (PARTITION BY statement_id ORDER BY place ROWS BETWEEN 1 FOLLOWING AND 3 FOLLOWING)
