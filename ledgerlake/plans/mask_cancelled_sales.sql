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
SELECT d.move_id, d.state,
       CASE WHEN d.state = 'cancel' THEN 'ANULADA' ELSE p.name END AS customer,
       CASE WHEN d.state = 'cancel' THEN '' ELSE p.vat END AS vat,
       CAST(CASE WHEN d.state = 'cancel' THEN 0 ELSE d.amount_untaxed END AS DECIMAL(18,2)) AS amount_untaxed,
       CAST(CASE WHEN d.state = 'cancel' THEN 0 ELSE d.amount_total END AS DECIMAL(18,2)) AS amount_total
FROM docs d LEFT JOIN partners p ON p.partner_id = d.partner_id
WHERE d.move_type IN ('out_invoice', 'out_refund')
