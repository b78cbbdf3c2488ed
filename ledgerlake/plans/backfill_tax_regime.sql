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
SELECT 'document' AS kind, d.move_id AS id, p.tax_regime, CAST(NULL AS VARCHAR) AS fiscal_position
FROM docs d LEFT JOIN partners p ON p.partner_id = d.partner_id
WHERE d.move_type IN ('in_invoice', 'in_refund')
UNION ALL
SELECT 'receipt', r.receipt_id, p.tax_regime, p.fiscal_position
FROM receipts r LEFT JOIN partners p ON p.partner_id = r.supplier_id
