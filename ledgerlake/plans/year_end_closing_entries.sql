WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY write_date DESC) AS rn FROM moves
    ) WHERE rn = 1
),
lines AS (SELECT DISTINCT ON (line_id) * FROM move_lines),
r AS (SELECT company_id, MIN(account_id) AS results FROM accounts WHERE account_type = 'equity_unaffected' AND is_carried_forward GROUP BY 1),
b AS (
    SELECT l.company_id, year(l.date) AS year, l.account_id, r.results, SUM(l.debit - l.credit) AS balance
    FROM lines l JOIN docs d ON d.move_id = l.move_id JOIN accounts a ON a.account_id = l.account_id JOIN r ON r.company_id = l.company_id
    WHERE d.state = 'posted' AND NOT a.is_carried_forward GROUP BY 1, 2, 3, 4
),
e AS (
    SELECT company_id, year, account_id, balance FROM b
    UNION ALL SELECT company_id, year, results, -SUM(balance) FROM b GROUP BY 1, 2, 3
)
SELECT company_id, CAST(year AS INTEGER) AS year, account_id, make_date(year, 12, 31) AS date,
       CAST(greatest(-balance, 0) AS DECIMAL(28,2)) AS debit, CAST(greatest(balance, 0) AS DECIMAL(28,2)) AS credit
FROM e WHERE balance <> 0
