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
    SELECT move_id FROM docs WHERE move_type IN ('in_invoice', 'in_refund') AND is_internal_credit_note
    UNION
    SELECT reversed_move_id FROM docs
    WHERE move_type IN ('in_invoice', 'in_refund') AND is_internal_credit_note AND reversed_move_id IS NOT NULL
),
c AS (
    SELECT COALESCE(l.project_id, d.project_id) AS project_id,
           COALESCE(pr.cost_type, pr.category_cost_type) AS ct,
           CASE WHEN d.move_type = 'in_refund' THEN -l.price_total ELSE l.price_total END AS amt
    FROM lines l JOIN docs d ON l.move_id = d.move_id
    LEFT JOIN products pr ON pr.product_id = l.product_id
    WHERE l.display_type = 'product' AND d.state = 'posted' AND d.move_type IN ('in_invoice', 'in_refund')
      AND d.move_id NOT IN (SELECT move_id FROM gone)
)
SELECT p.project_id,
       CAST(COALESCE(SUM(amt) FILTER (WHERE ct = 'honorarios'), 0) AS DECIMAL(28,2)) AS fees,
       CAST(COALESCE(SUM(amt) FILTER (WHERE ct = 'mano de obra'), 0) AS DECIMAL(28,2)) AS labour,
       CAST(COALESCE(SUM(amt) FILTER (WHERE ct = 'costo directo'), 0) AS DECIMAL(28,2)) AS direct,
       CAST(COALESCE(SUM(amt) FILTER (WHERE ct = 'impuestos'), 0) AS DECIMAL(28,2)) AS taxes,
       CAST(COALESCE(SUM(amt) FILTER (WHERE ct = 'administrativo'), 0) AS DECIMAL(28,2)) AS administration
FROM projects p LEFT JOIN c ON c.project_id = p.project_id
GROUP BY p.project_id
