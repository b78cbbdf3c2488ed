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
SELECT line_id, move_id, move_name, date, account_id, label, debit, credit,
       CAST(SUM(debit) OVER (PARTITION BY move_id) AS DECIMAL(28,2)) AS entry_debit,
       CAST(SUM(credit) OVER (PARTITION BY move_id) AS DECIMAL(28,2)) AS entry_credit
FROM posted WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31'
