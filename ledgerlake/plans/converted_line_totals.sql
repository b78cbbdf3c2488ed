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
r AS (SELECT DISTINCT company_id, currency, date, rate FROM rates),
s AS (SELECT move_id, company_id, currency, date FROM docs WHERE move_type IN ('out_invoice', 'out_refund')),
m AS (
    SELECT s.move_id, max(r.date) AS rate_date
    FROM s JOIN r ON r.company_id = s.company_id AND r.currency = s.currency AND r.date <= s.date
    WHERE s.currency <> 'GTQ' GROUP BY s.move_id
),
f AS (
    SELECT s.move_id, s.currency, r.rate
    FROM s LEFT JOIN m ON m.move_id = s.move_id
    LEFT JOIN r ON r.company_id = s.company_id AND r.currency = s.currency AND r.date = m.rate_date
),
g AS (
    SELECT l.move_id,
           CASE WHEN f.currency = 'GTQ' THEN CAST(round(l.price_unit * l.quantity, 2) * 100 AS HUGEINT)
                WHEN f.rate IS NULL THEN CAST(round(l.price_unit * l.quantity * 7.65, 2) * 100 AS HUGEINT)
                ELSE (sign(CAST(CAST(l.price_unit AS DECIMAL(38,4)) * 10000 AS HUGEINT) * CAST(CAST(l.quantity AS DECIMAL(38,4)) * 10000 AS HUGEINT) * 100) * ((2 * abs(CAST(CAST(l.price_unit AS DECIMAL(38,4)) * 10000 AS HUGEINT) * CAST(CAST(l.quantity AS DECIMAL(38,4)) * 10000 AS HUGEINT) * 100) + (CAST(CAST(f.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) // (2 * (CAST(CAST(f.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT)))))
           END AS cents
    FROM lines l JOIN f ON f.move_id = l.move_id
    WHERE l.display_type = 'product'
)
SELECT move_id, CAST(CAST(SUM(cents) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(28,2)) AS total FROM g GROUP BY move_id
