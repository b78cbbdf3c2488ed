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
used AS (
    SELECT p.*, a.currency AS account_currency,
           CASE WHEN a.currency IS NULL THEN p.debit WHEN p.amount_currency > 0 THEN p.amount_currency ELSE 0 END AS bdebit,
           CASE WHEN a.currency IS NULL THEN p.credit WHEN p.amount_currency < 0 THEN -p.amount_currency ELSE 0 END AS bcredit
    FROM posted p JOIN accounts a ON p.account_id = a.account_id
    WHERE a.account_type = 'asset_cash'
),
opening AS (
    SELECT account_id,
           CASE WHEN max(account_currency) IS NOT NULL AND COALESCE(SUM(amount_currency), 0) <> 0
                THEN SUM(amount_currency) ELSE SUM(debit - credit) END AS opening
    FROM used WHERE date < DATE '2024-01-01' GROUP BY account_id
)
SELECT u.account_id, u.date, u.move_id, u.line_id, u.label,
       CAST(u.bdebit AS DECIMAL(18,2)) AS debit, CAST(u.bcredit AS DECIMAL(18,2)) AS credit,
       CAST(COALESCE(o.opening, 0) AS DECIMAL(28,2)) AS opening,
       CAST(COALESCE(o.opening, 0) + SUM(u.bdebit - u.bcredit) OVER (
           PARTITION BY u.account_id ORDER BY u.date, u.move_id, u.line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance
FROM used u LEFT JOIN opening o ON u.account_id = o.account_id
WHERE u.date BETWEEN DATE '2024-01-01' AND DATE '2024-06-30'
