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
x AS (
    SELECT DISTINCT line_id, move_id, quantity, price_unit, discount, tax_id FROM (
        SELECT line_id, move_id, quantity, price_unit, discount, unnest(tax_ids) AS tax_id
        FROM lines WHERE display_type = 'product'
    )
),
j AS (
    SELECT x.line_id, x.move_id, x.tax_id, t.tax_class, t.method, t.value, COALESCE(t.is_included, false) AS inc,
           x.quantity AS q,
           round(CAST(x.price_unit * CAST(1 - COALESCE(x.discount, 0) * 0.01 AS DECIMAL(10,6)) AS DECIMAL(24,10))
                 * CAST(x.quantity AS DECIMAL(14,4)), 2) AS amount
    FROM x JOIN taxes t ON t.tax_id = x.tax_id
),
k AS (
    SELECT *,
           COALESCE(SUM(CASE WHEN inc AND method = 'fixed' THEN round(q * value, 2) END) OVER w, 0) AS f_sum,
           COALESCE(SUM(CASE WHEN inc AND method = 'percent' THEN value END) OVER w, 0) AS r_sum,
           MAX(CASE WHEN inc AND method = 'percent' THEN tax_id END) OVER w AS last_pct
    FROM j WINDOW w AS (PARTITION BY line_id)
),
b AS (
    SELECT *,
           CAST(CAST((sign(CAST((amount - f_sum) * 100 AS HUGEINT) * 1000000) * ((2 * abs(CAST((amount - f_sum) * 100 AS HUGEINT) * 1000000) + (CAST((1 + r_sum) * 1000000 AS HUGEINT))) // (2 * (CAST((1 + r_sum) * 1000000 AS HUGEINT))))) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(18,2)) AS base
    FROM k
),
o AS (
    SELECT *, CASE WHEN method = 'fixed' THEN round(q * value, 2) ELSE round(base * value, 2) END AS own
    FROM b
),
s AS (
    SELECT *, COALESCE(SUM(CASE WHEN inc AND method = 'percent' THEN own END) OVER (PARTITION BY line_id), 0) AS pct_sum
    FROM o
)
SELECT line_id, move_id, tax_id, tax_class, base,
       CAST(CASE WHEN inc AND method = 'percent' AND tax_id = last_pct
                 THEN amount - base - f_sum - (pct_sum - own) ELSE own END AS DECIMAL(18,2)) AS tax_amount
FROM s
