WITH mv AS (
    SELECT m.*, (m.move_id IS NULL OR m.journal_id IS NULL OR m.journal_id NOT IN (SELECT journal_id FROM journals WHERE journal_id IS NOT NULL)) AS bad
    FROM moves m
),
ml AS (
    SELECT l.*, (l.line_id IS NULL
                 OR l.move_id IS NULL OR l.move_id NOT IN (SELECT move_id FROM moves WHERE move_id IS NOT NULL)
                 OR l.account_id IS NULL OR l.account_id NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)) AS bad
    FROM move_lines l
)
SELECT 'accounts' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE account_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE account_id IS NULL) AS rows_invalid
FROM accounts
UNION ALL
SELECT 'journals' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE journal_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE journal_id IS NULL) AS rows_invalid
FROM journals
UNION ALL
SELECT 'taxes' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE tax_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE tax_id IS NULL) AS rows_invalid
FROM taxes
UNION ALL
SELECT 'rates' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE company_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE company_id IS NULL) AS rows_invalid
FROM rates
UNION ALL
SELECT 'projects' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE project_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE project_id IS NULL) AS rows_invalid
FROM projects
UNION ALL
SELECT 'partners' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE partner_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE partner_id IS NULL) AS rows_invalid
FROM partners
UNION ALL
SELECT 'products' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE product_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE product_id IS NULL) AS rows_invalid
FROM products
UNION ALL
SELECT 'receipts' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE receipt_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE receipt_id IS NULL) AS rows_invalid
FROM receipts
UNION ALL
SELECT 'payments' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE payment_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE payment_id IS NULL) AS rows_invalid
FROM payments
UNION ALL
SELECT 'reconciliations' AS table_name, COUNT(*) AS rows_read,
       COUNT(*) FILTER (WHERE reconciliation_id IS NOT NULL) AS rows_kept,
       CAST(0 AS BIGINT) AS rows_dropped,
       COUNT(*) FILTER (WHERE reconciliation_id IS NULL) AS rows_invalid
FROM reconciliations
UNION ALL
SELECT 'moves', COUNT(*),
       (SELECT COUNT(DISTINCT move_id) FROM mv WHERE NOT bad),
       COUNT(*) FILTER (WHERE NOT bad) - (SELECT COUNT(DISTINCT move_id) FROM mv WHERE NOT bad),
       COUNT(*) FILTER (WHERE bad)
FROM mv
UNION ALL
SELECT 'move_lines', COUNT(*),
       (SELECT COUNT(DISTINCT line_id) FROM ml WHERE NOT bad),
       COUNT(*) FILTER (WHERE NOT bad) - (SELECT COUNT(DISTINCT line_id) FROM ml WHERE NOT bad),
       COUNT(*) FILTER (WHERE bad)
FROM ml
