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
    SELECT account_id, company_id,
           CASE WHEN internal_group IN ('liability', 'equity', 'income') THEN -1 ELSE 1 END AS sign
    FROM accounts WHERE internal_group <> 'off_balance'
),
months AS (
    SELECT account_id, CAST(date_trunc('month', date) AS DATE) AS month,
           SUM(debit) AS debit, SUM(credit) AS credit
    FROM posted WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2
)
SELECT a.company_id, m.account_id, m.month,
       CAST(x.opening AS DECIMAL(28,2)) AS opening,
       CAST(m.debit AS DECIMAL(28,2)) AS debit,
       CAST(m.credit AS DECIMAL(28,2)) AS credit,
       CAST(x.opening + (m.debit - m.credit) * a.sign AS DECIMAL(28,2)) AS closing
FROM months m
JOIN acc a ON m.account_id = a.account_id
JOIN LATERAL (
    SELECT COALESCE(SUM((p.debit - p.credit) * a.sign), 0) AS opening
    FROM posted p WHERE p.account_id = m.account_id AND p.date < m.month
) x ON TRUE
