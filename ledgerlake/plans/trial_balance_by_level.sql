WITH tb AS (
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
SELECT a.company_id, a.account_id, a.code, a.name,
       CAST(CASE WHEN a.is_carried_forward THEN COALESCE(SUM(p.debit - p.credit) FILTER (WHERE p.date < DATE '2024-01-01'), 0) ELSE 0 END AS DECIMAL(28,2)) AS opening,
       CAST(COALESCE(SUM(p.debit) FILTER (WHERE p.date >= DATE '2024-01-01'), 0) AS DECIMAL(28,2)) AS debit,
       CAST(COALESCE(SUM(p.credit) FILTER (WHERE p.date >= DATE '2024-01-01'), 0) AS DECIMAL(28,2)) AS credit,
       CAST(CASE WHEN a.is_carried_forward THEN COALESCE(SUM(p.debit - p.credit) FILTER (WHERE p.date < DATE '2024-01-01'), 0) ELSE 0 END
            + COALESCE(SUM(p.debit - p.credit) FILTER (WHERE p.date >= DATE '2024-01-01'), 0) AS DECIMAL(28,2)) AS closing
FROM posted p JOIN accounts a ON p.account_id = a.account_id
WHERE p.date <= DATE '2024-09-30'
GROUP BY a.company_id, a.account_id, a.code, a.name, a.is_carried_forward
HAVING COUNT(*) FILTER (WHERE p.date >= DATE '2024-01-01') > 0
),
lv AS (
WITH t AS (SELECT account_id, company_id, code, trim(code) AS tcode FROM accounts),
by_code AS (SELECT company_id, tcode, min(account_id) AS id FROM t GROUP BY 1, 2)
SELECT t.account_id, t.company_id, t.code,
       (SELECT id FROM by_code b WHERE b.company_id = t.company_id AND length(t.tcode) >= 1 AND b.tcode = substr(t.tcode, 1, 1)) AS level1_id,
       (SELECT id FROM by_code b WHERE b.company_id = t.company_id AND length(t.tcode) >= 2 AND b.tcode = substr(t.tcode, 1, 2)) AS level2_id,
       (SELECT id FROM by_code b WHERE b.company_id = t.company_id AND length(t.tcode) >= 4 AND b.tcode = substr(t.tcode, 1, 4)) AS level4_id
FROM t
),
j AS (SELECT tb.*, lv.level1_id, lv.level2_id, lv.level4_id FROM tb JOIN lv ON lv.account_id = tb.account_id),
p AS (
    SELECT company_id, 1 AS level, level1_id AS parent_id, opening, debit, credit, closing FROM j
    UNION ALL SELECT company_id, 2, level2_id, opening, debit, credit, closing FROM j
    UNION ALL SELECT company_id, 4, level4_id, opening, debit, credit, closing FROM j
)
SELECT company_id, level, parent_id,
       CAST(SUM(opening) AS DECIMAL(28,2)) AS opening, CAST(SUM(debit) AS DECIMAL(28,2)) AS debit,
       CAST(SUM(credit) AS DECIMAL(28,2)) AS credit, CAST(SUM(closing) AS DECIMAL(28,2)) AS closing,
       COUNT(*) AS accounts
FROM p WHERE parent_id IS NOT NULL
GROUP BY company_id, level, parent_id
