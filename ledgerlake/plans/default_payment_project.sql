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
e AS (
    SELECT debit_line_id AS a, credit_line_id AS b, amount FROM reconciliations
    UNION ALL
    SELECT credit_line_id AS a, debit_line_id AS b, amount FROM reconciliations
),
pe AS (
    SELECT pay.payment_id, pay.move_id AS pay_move_id, ol.line_id AS other_line_id, ol.move_id AS other_move_id,
           od.move_type AS other_move_type, e.amount
    FROM payments pay
    JOIN lines pl ON pl.move_id = pay.move_id
    JOIN e ON e.a = pl.line_id
    JOIN lines ol ON ol.line_id = e.b
    LEFT JOIN docs od ON od.move_id = ol.move_id
    WHERE ol.move_id <> pay.move_id
),
f AS (SELECT payment_id, min(other_line_id) AS first_line_id FROM pe GROUP BY payment_id)
SELECT f.payment_id, f.first_line_id, COALESCE(l.project_id, d.project_id) AS project_id
FROM f LEFT JOIN lines l ON l.line_id = f.first_line_id LEFT JOIN docs d ON d.move_id = l.move_id
