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
k AS (
    SELECT series, ref AS number, true AS is_doc FROM docs WHERE move_type IN ('in_invoice', 'in_refund')
    UNION ALL
    SELECT series, number, false FROM receipts
),
kk AS (SELECT * FROM k WHERE series IS NOT NULL AND series <> '' AND number IS NOT NULL AND number <> '')
SELECT series, number, COUNT(*) AS uses, COUNT(*) FILTER (WHERE is_doc) AS doc_count
FROM kk GROUP BY series, number HAVING COUNT(*) >= 2
