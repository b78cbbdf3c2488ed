WITH docs AS (
    SELECT * EXCLUDE (rn) FROM (
        SELECT *, row_number() OVER (PARTITION BY move_id ORDER BY write_date DESC) AS rn FROM moves
    ) WHERE rn = 1
),
lines AS (SELECT DISTINCT ON (line_id) * FROM move_lines),
f AS (
    SELECT l.company_id, l.account_id, d.currency, last_day(l.date) AS month_end, l.amount_currency, l.debit - l.credit AS book
    FROM lines l JOIN docs d USING (move_id) JOIN accounts a ON a.account_id = l.account_id
    WHERE d.state = 'posted' AND d.currency <> 'GTQ' AND a.account_type IN ('asset_cash', 'asset_receivable', 'liability_payable')
),
months AS (SELECT DISTINCT last_day(m) AS month_end FROM (
    SELECT unnest(generate_series(date_trunc('month', MIN(month_end)), MAX(month_end), INTERVAL 1 MONTH)) AS m FROM f)),
g AS (SELECT company_id, account_id, currency, MIN(month_end) AS first FROM f GROUP BY 1, 2, 3),
b AS (
    SELECT g.company_id, g.account_id, g.currency, m.month_end,
           (SELECT SUM(amount_currency) FROM f WHERE f.company_id = g.company_id AND f.account_id = g.account_id AND f.currency = g.currency AND f.month_end <= m.month_end) AS foreign_balance,
           (SELECT SUM(book) FROM f WHERE f.company_id = g.company_id AND f.account_id = g.account_id AND f.currency = g.currency AND f.month_end <= m.month_end) AS book_balance,
           (SELECT arg_max(rate, date) FROM rates r WHERE r.company_id = g.company_id AND r.currency = g.currency AND r.date <= m.month_end) AS rate
    FROM g JOIN months m ON m.month_end >= g.first
),
v AS (
    -- Whole numbers keep the division exact: half-up to cents.
    SELECT *, CASE WHEN rate IS NULL THEN round(foreign_balance * 7.65, 2) ELSE
        CAST(sign(foreign_balance) * ((2 * abs(CAST(foreign_balance * 100 AS HUGEINT)) * 100000000 + CAST(rate * 100000000 AS HUGEINT))
             // (2 * CAST(rate * 100000000 AS HUGEINT))) AS DECIMAL(28,0)) * 0.01 END AS value
    FROM b
)
SELECT company_id, account_id, currency, month_end, CAST(foreign_balance AS DECIMAL(28,2)) AS foreign_balance,
       CAST(book_balance AS DECIMAL(28,2)) AS book_balance, CAST(value AS DECIMAL(28,2)) AS value,
       CAST(value - book_balance AS DECIMAL(28,2)) AS unrealised,
       CAST(value - book_balance - COALESCE(LAG(value - book_balance) OVER (PARTITION BY company_id, account_id, currency ORDER BY month_end), 0) AS DECIMAL(28,2)) AS to_book
FROM v
