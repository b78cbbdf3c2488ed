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
    SELECT COALESCE(l.project_id, d.project_id) AS project_id, date_trunc('month', d.date)::DATE AS month,
           COALESCE(pr.cost_type, pr.category_cost_type) AS ct,
           CASE WHEN d.move_type = 'in_refund' THEN -l.price_total ELSE l.price_total END AS amt
    FROM lines l JOIN docs d ON l.move_id = d.move_id
    LEFT JOIN products pr ON pr.product_id = l.product_id
    WHERE l.display_type = 'product' AND d.state = 'posted' AND d.move_type IN ('in_invoice', 'in_refund')
      AND d.move_id NOT IN (SELECT move_id FROM gone)
),
m AS (
    SELECT project_id, month, SUM(amt) AS cost FROM c
    WHERE ct IN ('honorarios', 'mano de obra', 'costo directo', 'impuestos', 'administrativo') GROUP BY 1, 2
),
s AS (SELECT project_id, unnest(generate_series(MIN(month), MAX(month), INTERVAL 1 MONTH))::DATE AS month FROM m GROUP BY 1),
t AS (
    SELECT s.project_id, s.month, COALESCE(m.cost, 0) AS cost, SUM(COALESCE(m.cost, 0)) OVER (PARTITION BY s.project_id ORDER BY s.month) AS cost_to_date
    FROM s LEFT JOIN m ON m.project_id = s.project_id AND m.month = s.month
)
SELECT t.project_id, t.month, CAST(cost AS DECIMAL(28,2)) AS cost, CAST(cost_to_date AS DECIMAL(28,2)) AS cost_to_date,
       CAST(planned_amount AS DECIMAL(28,2)) AS budget, CAST(planned_amount - cost_to_date AS DECIMAL(28,2)) AS remaining,
       cost_to_date > planned_amount AS is_over
FROM t JOIN projects p ON p.project_id = t.project_id
