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
acc AS (
    SELECT account_id,
           CASE behavior WHEN 'plus_debit_minus_credit' THEN 1 WHEN 'plus_credit_minus_debit' THEN -1 END AS sign
    FROM accounts
),
opening AS (
    SELECT account_id, SUM(debit - credit) AS raw FROM posted WHERE date < DATE '2024-01-01' GROUP BY account_id
)
SELECT p.account_id, p.line_id, p.date, p.move_id, p.project_id, p.partner_id, p.label, p.debit, p.credit,
       CAST(COALESCE(o.raw, 0) * a.sign AS DECIMAL(28,2)) AS opening,
       CAST(COALESCE(o.raw, 0) * a.sign + SUM((p.debit - p.credit) * a.sign) OVER (
           PARTITION BY p.account_id ORDER BY p.date, p.move_id, p.line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance
FROM posted p JOIN acc a ON p.account_id = a.account_id
LEFT JOIN opening o ON p.account_id = o.account_id
WHERE p.date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
