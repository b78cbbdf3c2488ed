WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY write_date DESC) AS rn FROM moves
    ) WHERE rn = 1
),
lines AS (SELECT DISTINCT ON (line_id) * FROM move_lines),
posted AS (
    SELECT l.*, d.name AS move_name, d.journal_id AS doc_journal_id
    FROM lines l JOIN docs d ON l.move_id = d.move_id
    WHERE d.state = 'posted'
),
n AS (
    SELECT l.move_id, string_agg(pj.name, ' ' ORDER BY l.line_id) AS projects
    FROM lines l JOIN projects pj ON pj.project_id = l.project_id
    GROUP BY l.move_id
)
SELECT d.move_id, COALESCE(n.projects, '') AS projects
FROM docs d LEFT JOIN n ON n.move_id = d.move_id
WHERE d.move_type = 'in_invoice'
