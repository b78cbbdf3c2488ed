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
s AS (
    SELECT doc_journal_id AS journal_id, date, account_id, SUM(debit) AS debit, SUM(credit) AS credit
    FROM posted WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'
    GROUP BY 1, 2, 3
)
SELECT journal_id, date, account_id, CAST(debit AS DECIMAL(28,2)) AS debit, CAST(credit AS DECIMAL(28,2)) AS credit,
       CAST(SUM(debit) OVER (PARTITION BY journal_id, date) AS DECIMAL(28,2)) AS day_debit,
       CAST(SUM(credit) OVER (PARTITION BY journal_id, date) AS DECIMAL(28,2)) AS day_credit
FROM s
