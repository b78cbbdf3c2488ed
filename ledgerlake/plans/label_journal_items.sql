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
SELECT l.line_id,
       CASE WHEN d.series IS NULL AND d.ref IS NULL THEN NULL ELSE concat_ws(' - ', d.series, d.ref) END AS doc_number,
       CASE WHEN l.project_id IS NOT NULL THEN '[' || pj.code || '] ' || pj.name END AS project_label,
       a.code || ' - ' || a.name AS account_label,
       CASE WHEN l.label IS NULL OR l.label = '' THEN '-' ELSE l.label END AS description,
       format('{:,.2f}', l.debit) AS debit_text,
       format('{:,.2f}', l.credit) AS credit_text
FROM lines l
LEFT JOIN docs d ON d.move_id = l.move_id
LEFT JOIN projects pj ON pj.project_id = l.project_id
LEFT JOIN accounts a ON a.account_id = l.account_id
