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
    SELECT reversed_move_id AS move_id, SUM(amount_total_signed) AS s, COUNT(*) AS c
    FROM docs WHERE move_type = 'in_refund' AND state = 'posted' AND reversed_move_id IS NOT NULL
    GROUP BY 1
)
SELECT b.move_id, CAST(COALESCE(n.s, 0) AS DECIMAL(28,2)) AS credit_notes, COALESCE(n.c, 0) AS note_count
FROM docs b LEFT JOIN n ON n.move_id = b.move_id
WHERE b.move_type = 'in_invoice'
