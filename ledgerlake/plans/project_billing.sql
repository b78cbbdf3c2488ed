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
gone AS (
    SELECT move_id FROM docs WHERE is_internal_credit_note
    UNION
    SELECT reversed_move_id FROM docs WHERE is_internal_credit_note AND reversed_move_id IS NOT NULL
),
b AS (
    SELECT project_id, company_id,
           SUM(CASE WHEN move_type = 'out_refund' THEN -amount_total ELSE amount_total END) AS billed
    FROM docs
    WHERE state = 'posted' AND move_type IN ('out_invoice', 'out_refund') AND project_id IS NOT NULL
      AND move_id NOT IN (SELECT move_id FROM gone)
    GROUP BY project_id, company_id
)
SELECT p.project_id, p.company_id, CAST(COALESCE(b.billed, 0) AS DECIMAL(28,2)) AS billed
FROM projects p LEFT JOIN b ON b.project_id = p.project_id AND b.company_id = p.company_id
