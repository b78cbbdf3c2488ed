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
)
SELECT d.move_id, d.name, d.date, d.journal_id,
       CAST(SUM(l.debit) AS DECIMAL(28,2)) AS debit, CAST(SUM(l.credit) AS DECIMAL(28,2)) AS credit,
       COUNT(*) AS line_count, bool_or(l.project_id IS NOT NULL) AS has_project
FROM docs d JOIN lines l ON l.move_id = d.move_id
WHERE d.state = 'posted' AND d.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
GROUP BY d.move_id, d.name, d.date, d.journal_id
