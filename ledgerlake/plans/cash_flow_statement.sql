WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY write_date DESC) AS rn FROM moves
    ) WHERE rn = 1 AND state = 'posted'
),
items AS (
    SELECT l.line_id, l.move_id, l.account_id, l.debit - l.credit AS balance, COALESCE(a.account_type, '') AS account_type,
           d.company_id, CAST(date_trunc('month', d.date) AS DATE) AS month, d.move_type
    FROM (SELECT DISTINCT ON (line_id) * FROM move_lines) l JOIN docs d USING (move_id) LEFT JOIN accounts a USING (account_id)
),
own AS (
    SELECT * FROM items
    WHERE account_type <> 'asset_cash' AND move_id IN (SELECT move_id FROM items WHERE account_type = 'asset_cash')
),
targets AS (
    SELECT *, SUM(balance) OVER (PARTITION BY move_id) AS whole FROM items
    WHERE move_type IN ('in_invoice', 'in_refund', 'out_invoice', 'out_refund')
      AND account_type NOT IN ('asset_receivable', 'liability_payable')
),
settled AS (
    SELECT o.line_id, o.company_id, o.month, i.move_id AS invoice_id,
           CASE WHEN i.line_id = r.debit_line_id THEN r.amount ELSE -r.amount END AS amount
    FROM reconciliations r
    JOIN own o ON o.line_id IN (r.debit_line_id, r.credit_line_id)
    JOIN items i ON i.line_id = CASE WHEN o.line_id = r.debit_line_id THEN r.credit_line_id ELSE r.debit_line_id END
    WHERE i.move_id <> o.move_id AND i.move_id IN (SELECT move_id FROM targets WHERE whole <> 0)
),
parts AS (
    SELECT company_id, month, account_id,
           CAST(-balance - COALESCE((SELECT SUM(amount) FROM settled s WHERE s.line_id = own.line_id), 0) AS DOUBLE) AS part
    FROM own
    UNION ALL
    SELECT s.company_id, s.month, t.account_id, CAST(s.amount AS DOUBLE) * CAST(t.balance AS DOUBLE) / CAST(t.whole AS DOUBLE)
    FROM settled s JOIN targets t ON t.move_id = s.invoice_id
)
SELECT company_id, month, account_id, SUM(greatest(part, 0)) AS received, SUM(greatest(-part, 0)) AS paid
FROM parts WHERE part <> 0 GROUP BY 1, 2, 3
