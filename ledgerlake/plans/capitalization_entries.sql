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
cb AS (
    SELECT b.move_id, b.partner_id, b.company_id, b.date FROM docs b
    WHERE b.state = 'posted' AND b.move_type = 'in_invoice'
      AND (b.capitalized_move_id IS NULL
           OR NOT EXISTS (SELECT 1 FROM docs c WHERE c.move_id = b.capitalized_move_id AND c.state = 'posted'))
),
cj AS (
    SELECT company_id, min(journal_id) AS journal_id, arg_min(capitalization_account_id, journal_id) AS cap_account
    FROM journals WHERE capitalization_account_id IS NOT NULL GROUP BY company_id
),
amt AS (
    SELECT cb.move_id, cb.partner_id, cj.journal_id, cj.cap_account, p.payable_account_id,
           SUM(l.credit) AS amount
    FROM cb JOIN cj ON cj.company_id = cb.company_id
    JOIN partners p ON p.partner_id = cb.partner_id
    JOIN lines l ON l.move_id = cb.move_id AND l.account_id = p.payable_account_id
    GROUP BY 1, 2, 3, 4, 5
    HAVING SUM(l.credit) > 0
)
SELECT move_id AS bill_move_id, 'debit' AS side, journal_id, payable_account_id AS account_id, partner_id,
       DATE '2025-12-31' AS date, CAST(amount AS DECIMAL(28,2)) AS amount FROM amt
UNION ALL
SELECT move_id, 'credit', journal_id, cap_account, partner_id, DATE '2025-12-31', CAST(amount AS DECIMAL(28,2)) FROM amt
