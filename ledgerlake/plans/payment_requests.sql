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
    SELECT reversed_move_id AS move_id, SUM(amount_total_signed) AS s
    FROM docs WHERE move_type = 'in_refund' AND state = 'posted' AND reversed_move_id IS NOT NULL
    GROUP BY 1
),
b AS (
    SELECT d.move_id, d.partner_id, d.due_date, CAST(-d.amount_residual_signed AS DECIMAL(18,2)) AS amount,
           CAST(COALESCE(d.income_tax_withheld, 0) AS DECIMAL(18,2)) AS withheld,
           CAST(COALESCE(n.s, 0) AS DECIMAL(28,2)) AS credit_notes
    FROM docs d LEFT JOIN n ON n.move_id = d.move_id
    WHERE d.move_type = 'in_invoice' AND d.state = 'posted' AND d.amount_residual_signed < 0
      AND d.due_date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
),
r AS (SELECT *, CAST(amount - withheld - credit_notes AS DECIMAL(28,2)) AS net FROM b)
SELECT r.move_id, r.partner_id, p.name AS supplier_name, r.due_date, r.amount, r.withheld, r.credit_notes, r.net,
       CAST(SUM(r.amount) OVER (PARTITION BY r.partner_id) AS DECIMAL(28,2)) AS supplier_amount,
       CAST(SUM(r.net) OVER (PARTITION BY r.partner_id) AS DECIMAL(28,2)) AS supplier_net
FROM r LEFT JOIN partners p ON p.partner_id = r.partner_id
