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
cst AS (
    SELECT l.line_id,
           CASE WHEN l.receipt_id IS NOT NULL THEN 'petty_cash' ELSE 'invoice' END AS source,
           COALESCE(l.project_id, d.project_id) AS project_id,
           CASE WHEN l.receipt_id IS NOT NULL THEN r.date ELSE d.date END AS date,
           d.partner_id, pa.vat, l.product_id, l.label, l.quantity, l.price_unit,
           CAST(CASE WHEN d.move_type = 'in_refund' THEN -l.price_total ELSE l.price_total END AS DECIMAL(18,2)) AS total
    FROM lines l JOIN docs d ON d.move_id = l.move_id
    LEFT JOIN products pr ON pr.product_id = l.product_id
    LEFT JOIN receipts r ON r.receipt_id = l.receipt_id
    LEFT JOIN partners pa ON pa.partner_id = d.partner_id
    WHERE l.display_type = 'product' AND d.state = 'posted' AND d.move_type IN ('in_invoice', 'in_refund')
      AND NOT COALESCE(pr.code = 'ISR RETENCIONES', false) AND NOT COALESCE(pr.exclude_from_costs, false)
),
c AS (SELECT project_id, partner_id, CAST(date_trunc('month', date) AS DATE) AS month, total FROM cst)
SELECT 'detail' AS level, project_id, partner_id, month, CAST(SUM(total) AS DECIMAL(28,2)) AS total, COUNT(*) AS line_count
FROM c GROUP BY project_id, partner_id, month
UNION ALL
SELECT 'project', project_id, NULL, NULL, CAST(SUM(total) AS DECIMAL(28,2)), COUNT(*) FROM c GROUP BY project_id
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(SUM(total) AS DECIMAL(28,2)), COUNT(*) FROM c
