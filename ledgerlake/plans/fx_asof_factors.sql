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
    WHERE s.currency <> 'GTQ'
    GROUP BY s.move_id
)
SELECT s.move_id, s.currency, m.rate_date,
       CAST(CASE WHEN s.currency = 'GTQ' THEN 1 WHEN m.rate_date IS NULL THEN 7.65 ELSE CAST(CAST((sign(CAST(10000000000000000 AS HUGEINT)) * ((2 * abs(CAST(10000000000000000 AS HUGEINT)) + (CAST(CAST(r.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT))) // (2 * (CAST(CAST(r.rate AS DECIMAL(38,8)) * 100000000 AS HUGEINT))))) AS DECIMAL(28,0)) * CAST(0.00000001 AS DECIMAL(10,8)) AS DECIMAL(18,8)) END AS DECIMAL(18,8)) AS factor
FROM s LEFT JOIN m ON m.move_id = s.move_id
LEFT JOIN r ON r.company_id = s.company_id AND r.currency = s.currency AND r.date = m.rate_date
