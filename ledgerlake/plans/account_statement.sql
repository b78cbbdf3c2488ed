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
SELECT l.account_id, l.line_id, l.date, l.move_id, d.journal_id, l.label, l.debit, l.credit,
       CAST(SUM(l.credit - l.debit) OVER (
           PARTITION BY l.account_id ORDER BY l.date, l.move_id, l.line_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(28,2)) AS balance
FROM lines l JOIN docs d ON l.move_id = d.move_id
WHERE d.state IN ('posted', 'draft') AND l.date BETWEEN DATE '2024-01-01' AND DATE '2024-03-31'
