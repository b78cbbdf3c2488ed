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
pl AS (
    SELECT l.move_id, l.partner_id, d.company_id, d.date, d.payment_reference, d.currency, d.amount_total_signed,
           CASE WHEN d.move_type = 'out_refund' THEN -1 ELSE 1 END AS sgn,
           COALESCE(pr.kind IN ('articulo', 'bien'), false) AS goods, l.price_subtotal, l.price_total
    FROM lines l JOIN docs d ON l.move_id = d.move_id
    LEFT JOIN products pr ON pr.product_id = l.product_id
    LEFT JOIN partners pa ON pa.partner_id = l.partner_id
    WHERE l.display_type = 'product' AND d.state = 'posted' AND d.move_type IN ('out_invoice', 'out_refund')
      AND NOT COALESCE(pr.exclude_from_books, false) AND NOT COALESCE(pa.exclude_from_books, false)
)
SELECT move_id, partner_id, company_id, date, payment_reference AS number, currency,
       CAST(COALESCE(SUM(CASE WHEN goods THEN price_subtotal * sgn END), 0) AS DECIMAL(28,2)) AS goods_base,
       CAST(COALESCE(SUM(CASE WHEN goods THEN (price_total - price_subtotal) * sgn END), 0) AS DECIMAL(28,2)) AS goods_tax,
       CAST(COALESCE(SUM(CASE WHEN NOT goods THEN price_subtotal * sgn END), 0) AS DECIMAL(28,2)) AS service_base,
       CAST(COALESCE(SUM(CASE WHEN NOT goods THEN (price_total - price_subtotal) * sgn END), 0) AS DECIMAL(28,2)) AS service_tax,
       amount_total_signed AS total
FROM pl
GROUP BY move_id, partner_id, company_id, date, payment_reference, currency, amount_total_signed
