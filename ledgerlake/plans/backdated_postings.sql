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
SELECT move_id, company_id, journal_id, date, write_date,
       CAST(datediff('day', date, CAST(write_date AS DATE)) AS INTEGER) AS days_late
FROM docs
WHERE state = 'posted' AND datediff('day', date, CAST(write_date AS DATE)) > 30
