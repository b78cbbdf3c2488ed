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
SELECT move_id, partner_id, company_id, due_date, CAST(-amount_residual_signed AS DECIMAL(18,2)) AS amount
FROM docs
WHERE move_type = 'in_invoice' AND state = 'posted' AND amount_residual_signed < 0
  AND due_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
