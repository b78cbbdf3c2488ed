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
SELECT move_id,
       CASE WHEN move_type = 'in_refund' THEN 'NC'
            WHEN invoice_type = 'nota_debito' THEN 'ND'
            WHEN invoice_type = 'special_invoice' THEN 'FESP'
            WHEN invoice_type = 'cambiaria' THEN 'FCAM'
            WHEN invoice_type = 'cambiaria_exp' THEN 'FEXP'
            ELSE 'FACT' END
       || CASE WHEN tax_regime = 'small_taxpayer_withholding' THEN ' PEQ' ELSE '' END AS doc_code,
       CASE WHEN move_type = 'in_refund' THEN -1 ELSE 1 END AS sign
FROM docs WHERE state = 'posted' AND move_type IN ('in_invoice', 'in_refund')
