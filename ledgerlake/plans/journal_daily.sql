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
SELECT company_id, date, move_id, move_name, account_id, label,
       CAST(SUM(debit) AS DECIMAL(28,2)) AS debit, CAST(SUM(credit) AS DECIMAL(28,2)) AS credit
FROM posted WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
GROUP BY company_id, date, move_id, move_name, account_id, label
