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
v AS (SELECT * FROM docs WHERE move_type IN ('in_invoice', 'in_refund')),
gone AS (
    SELECT move_id FROM v WHERE is_internal_credit_note
    UNION
    SELECT reversed_move_id FROM v WHERE is_internal_credit_note AND reversed_move_id IS NOT NULL
)
SELECT move_id, move_type FROM v WHERE move_id NOT IN (SELECT move_id FROM gone)
