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
vend AS (SELECT * FROM docs WHERE move_type IN ('in_invoice', 'in_refund') AND state = 'posted'),
gone AS (
    SELECT move_id FROM docs WHERE move_type IN ('in_invoice', 'in_refund') AND is_internal_credit_note
    UNION
    SELECT reversed_move_id FROM docs
    WHERE move_type IN ('in_invoice', 'in_refund') AND is_internal_credit_note AND reversed_move_id IS NOT NULL
),
pl AS (
    SELECT l.*, d.company_id AS d_company, d.date AS d_date, d.ref AS d_ref, d.amount_total_signed AS d_total,
           d.is_petty_cash AS d_petty, pr.kind, pa.fiscal_position AS p_pos
    FROM lines l JOIN vend d ON l.move_id = d.move_id
    LEFT JOIN products pr ON pr.product_id = l.product_id
    LEFT JOIN partners pa ON pa.partner_id = l.partner_id
    WHERE l.display_type = 'product'
      AND NOT COALESCE(pr.exclude_from_books, false) AND NOT COALESCE(pa.exclude_from_books, false)
),
rws AS (
    SELECT move_id, CAST(NULL AS BIGINT) AS receipt_id, partner_id AS row_partner, d_company, d_date,
           d_ref AS number, d_total, kind, p_pos AS pos, debit, credit
    FROM pl WHERE NOT d_petty AND move_id NOT IN (SELECT move_id FROM gone)
    UNION ALL
    SELECT pl.move_id, pl.receipt_id, r.supplier_id, d_company, d_date, r.number, d_total, kind,
           COALESCE(r.fiscal_position, p_pos), debit, credit
    FROM pl LEFT JOIN receipts r ON r.receipt_id = pl.receipt_id
    WHERE d_petty AND pl.receipt_id IS NOT NULL
),
c AS (
    SELECT *, COALESCE(lower(pos) LIKE '%pequeño contribuyente%', false) AS small,
           COALESCE(kind IN ('articulo', 'bien'), false) AS goods, debit - credit AS base
    FROM rws
)
SELECT move_id, receipt_id, row_partner AS partner_id, d_company AS company_id, d_date AS date, number,
       CAST(COALESCE(SUM(CASE WHEN NOT small AND goods THEN base END), 0) AS DECIMAL(28,2)) AS goods_base,
       CAST(COALESCE(SUM(CASE WHEN NOT small AND goods THEN round(base * 0.12, 2) END), 0) AS DECIMAL(28,2)) AS goods_vat,
       CAST(COALESCE(SUM(CASE WHEN NOT small AND NOT goods THEN base END), 0) AS DECIMAL(28,2)) AS service_base,
       CAST(COALESCE(SUM(CASE WHEN NOT small AND NOT goods THEN round(base * 0.12, 2) END), 0) AS DECIMAL(28,2)) AS service_vat,
       CAST(COALESCE(SUM(CASE WHEN small AND goods THEN base END), 0) AS DECIMAL(28,2)) AS small_goods_base,
       CAST(COALESCE(SUM(CASE WHEN small AND NOT goods THEN base END), 0) AS DECIMAL(28,2)) AS small_service_base,
       d_total AS total
FROM c
GROUP BY move_id, receipt_id, row_partner, d_company, d_date, number, d_total
