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
r AS (SELECT * FROM docs WHERE payment_reference IS NOT NULL AND payment_reference <> ''),
f AS (
    SELECT payment_reference, COUNT(*) AS holders,
           arg_min(move_id, (invoice_date IS NULL, invoice_date, move_id)) AS first_move_id
    FROM r GROUP BY payment_reference
)
SELECT r.move_id, r.payment_reference, f.first_move_id, p.name AS first_partner, fd.invoice_date AS first_date
FROM r JOIN f ON f.payment_reference = r.payment_reference
JOIN docs fd ON fd.move_id = f.first_move_id
LEFT JOIN partners p ON p.partner_id = fd.partner_id
WHERE r.move_type = 'out_invoice' AND f.holders >= 2
