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
SELECT d.move_id,
       COALESCE(d.tax_regime = 'small_taxpayer_withholding', false) AS by_document,
       COALESCE(p.tax_regime = 'small_taxpayer_withholding', false) AS by_partner,
       COALESCE(lower(p.fiscal_position) LIKE '%peque%', false) AS by_position_word,
       COALESCE(lower(p.fiscal_position) LIKE '%pequeño contribuyente%', false) AS by_position_phrase
FROM docs d LEFT JOIN partners p ON p.partner_id = d.partner_id
WHERE d.move_type IN ('in_invoice', 'in_refund')
