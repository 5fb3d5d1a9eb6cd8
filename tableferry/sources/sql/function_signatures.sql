WITH lines AS (
    SELECT *, max(line_no) FILTER (NOT coalesce(starts_with(function_desc, ' '), false))
                  OVER (PARTITION BY function_id ORDER BY line_no) AS opened_at
    FROM (SELECT DISTINCT * FROM function_lines)
), sections AS (
    SELECT function_id, lower(split_part(function_desc, ':', 1)) AS section_name,
           min(line_no) AS opened_at
    FROM function_lines
    WHERE starts_with(function_desc, 'Input:') OR starts_with(function_desc, 'Returns:')
    GROUP BY ALL
), entries AS (
    SELECT function_id, section_name, line_no,
           trim(function_desc[if(line_no = opened_at, length(section_name) + 2, 1):], ' ')
               AS entry_text
    FROM lines JOIN sections USING (function_id, opened_at)
)
SELECT function_id, section_name,
       row_number() OVER (PARTITION BY function_id, section_name ORDER BY line_no)::INT AS ordinal,
       entry_text
FROM entries
WHERE entry_text <> '' AND NOT (section_name = 'input' AND entry_text = '()')
