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
g AS (SELECT move_id, amount_total AS gross, CAST(amount_total * 100 AS HUGEINT) AS cents FROM docs
      WHERE state = 'posted' AND move_type = 'out_invoice'),
b AS (SELECT move_id, gross, CAST(CAST((sign(cents * 100) * ((2 * abs(cents * 100) + (112)) // (2 * (112)))) AS DECIMAL(28,0)) * 0.01 AS DECIMAL(18,2)) AS base FROM g)
SELECT move_id, gross, base, CAST(gross - base AS DECIMAL(18,2)) AS vat FROM b
