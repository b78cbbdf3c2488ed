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
p AS (SELECT company_id, CAST(year(date) AS INTEGER) AS year, CAST(date_trunc('month', date) AS DATE) AS month, debit, credit FROM posted)
SELECT 'month' AS level, company_id, year, month, CAST(SUM(debit) AS DECIMAL(28,2)) AS debit, CAST(SUM(credit) AS DECIMAL(28,2)) AS credit FROM p GROUP BY 2, 3, 4
UNION ALL
SELECT 'year', company_id, year, NULL, CAST(SUM(debit) AS DECIMAL(28,2)), CAST(SUM(credit) AS DECIMAL(28,2)) FROM p GROUP BY 2, 3
UNION ALL
SELECT 'total', company_id, NULL, NULL, CAST(SUM(debit) AS DECIMAL(28,2)), CAST(SUM(credit) AS DECIMAL(28,2)) FROM p GROUP BY 2
