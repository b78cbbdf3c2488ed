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
cb AS (
    SELECT b.move_id, b.partner_id, b.company_id, b.date FROM docs b
    WHERE b.state = 'posted' AND b.move_type = 'in_invoice'
      AND (b.capitalized_move_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM docs c WHERE c.move_id = b.capitalized_move_id AND c.state = 'posted'))
)
SELECT move_id, partner_id, company_id, date FROM cb
