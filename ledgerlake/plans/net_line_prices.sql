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
)
SELECT l.line_id,
       CAST(round(l.price_unit * CAST(1 - COALESCE(l.discount, 0) * 0.01 AS DECIMAL(10,6)), 4)
            * CASE WHEN d.move_type IN ('in_refund', 'out_refund') THEN -1 ELSE 1 END AS DECIMAL(18,4)) AS net_price
FROM lines l JOIN docs d ON l.move_id = d.move_id
WHERE l.display_type = 'product'
