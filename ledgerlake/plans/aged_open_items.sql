WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY write_date DESC) AS rn FROM moves
    ) WHERE rn = 1
),
lines AS (SELECT DISTINCT ON (line_id) * FROM move_lines),
dated AS (
    SELECT l.*, d.due_date FROM lines l JOIN docs d USING (move_id)
    WHERE d.state = 'posted' AND l.date <= DATE '2024-12-31'
),
edges AS (
    SELECT * FROM reconciliations
    WHERE debit_line_id IN (SELECT line_id FROM dated) AND credit_line_id IN (SELECT line_id FROM dated)
),
items AS (
    SELECT i.company_id, i.partner_id, a.account_type, DATE '2024-12-31' - i.due_date AS days,
           i.debit - i.credit
           - COALESCE((SELECT SUM(amount) FROM edges WHERE debit_line_id = i.line_id), 0)
           + COALESCE((SELECT SUM(amount) FROM edges WHERE credit_line_id = i.line_id), 0) AS open
    FROM dated i JOIN accounts a USING (account_id)
    WHERE a.account_type IN ('asset_receivable', 'liability_payable')
)
SELECT company_id, partner_id, account_type,
       CAST(COALESCE(SUM(open) FILTER (days <= 0), 0) AS DECIMAL(28,2)) AS not_due,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 1 AND 30), 0) AS DECIMAL(28,2)) AS days_1_30,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 31 AND 60), 0) AS DECIMAL(28,2)) AS days_31_60,
       CAST(COALESCE(SUM(open) FILTER (days BETWEEN 61 AND 90), 0) AS DECIMAL(28,2)) AS days_61_90,
       CAST(COALESCE(SUM(open) FILTER (days > 90), 0) AS DECIMAL(28,2)) AS days_over_90,
       CAST(SUM(open) AS DECIMAL(28,2)) AS total
FROM items WHERE open <> 0 GROUP BY 1, 2, 3
