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
SELECT a.company_id, a.account_id,
       CAST(COALESCE(SUM(p.debit - p.credit), 0) AS DECIMAL(28,2)) AS balance
FROM accounts a LEFT JOIN posted p
  ON p.account_id = a.account_id AND p.date < DATE '2024-07-01'
 AND (a.is_carried_forward OR p.date >= DATE '2024-01-01')
GROUP BY a.company_id, a.account_id
