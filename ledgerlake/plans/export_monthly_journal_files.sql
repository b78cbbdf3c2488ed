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
p AS (SELECT company_id, CAST(date_trunc('month', date) AS DATE) AS month, line_id, move_id, date, account_id, debit, credit FROM posted)
SELECT company_id, month,
       row_number() OVER (PARTITION BY company_id, month ORDER BY date, move_id, line_id) AS row_number,
       line_id, move_id, date, account_id, CAST(debit AS DECIMAL(28,2)) AS debit, CAST(credit AS DECIMAL(28,2)) AS credit
FROM p
UNION ALL
SELECT company_id, month, NULL, NULL, NULL, NULL, NULL, CAST(SUM(debit) AS DECIMAL(28,2)), CAST(SUM(credit) AS DECIMAL(28,2))
FROM p GROUP BY company_id, month
