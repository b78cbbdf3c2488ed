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
pr AS (
    SELECT move_id, arg_min(bank_ref, payment_id) AS payment_ref FROM payments
    WHERE length(trim(COALESCE(bank_ref, ''))) > 0 GROUP BY move_id
)
SELECT d.move_id, COALESCE(pr.payment_ref, d.bank_ref) AS bank_ref
FROM docs d LEFT JOIN pr ON pr.move_id = d.move_id
