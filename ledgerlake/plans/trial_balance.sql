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
SELECT a.company_id, a.account_id, a.code, a.name,
       CAST(CASE WHEN a.is_carried_forward THEN COALESCE(SUM(p.debit - p.credit) FILTER (WHERE p.date < DATE '2024-01-01'), 0) ELSE 0 END AS DECIMAL(28,2)) AS opening,
       CAST(COALESCE(SUM(p.debit) FILTER (WHERE p.date >= DATE '2024-01-01'), 0) AS DECIMAL(28,2)) AS debit,
       CAST(COALESCE(SUM(p.credit) FILTER (WHERE p.date >= DATE '2024-01-01'), 0) AS DECIMAL(28,2)) AS credit,
       CAST(CASE WHEN a.is_carried_forward THEN COALESCE(SUM(p.debit - p.credit) FILTER (WHERE p.date < DATE '2024-01-01'), 0) ELSE 0 END
            + COALESCE(SUM(p.debit - p.credit) FILTER (WHERE p.date >= DATE '2024-01-01'), 0) AS DECIMAL(28,2)) AS closing
FROM posted p JOIN accounts a ON p.account_id = a.account_id
WHERE p.date <= DATE '2024-09-30'
GROUP BY a.company_id, a.account_id, a.code, a.name, a.is_carried_forward
HAVING COUNT(*) FILTER (WHERE p.date >= DATE '2024-01-01') > 0
