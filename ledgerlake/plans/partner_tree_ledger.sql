WITH RECURSIVE docs AS (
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
roots AS (SELECT partner_id FROM partners WHERE parent_id IS NULL),
t(root_id, partner_id, depth) AS (
    SELECT partner_id, partner_id, 0 FROM roots
    UNION
    SELECT t.root_id, p.partner_id, t.depth + 1
    FROM t JOIN partners p ON p.parent_id = t.partner_id
    WHERE t.depth < 1000
),
m AS (SELECT root_id, partner_id, min(depth) AS depth FROM t GROUP BY 1, 2),
sizes AS (SELECT root_id, COUNT(*) AS member_count FROM m GROUP BY root_id),
pl AS (
    SELECT p.partner_id, a.account_type, p.debit, p.credit
    FROM posted p JOIN accounts a ON a.account_id = p.account_id
    WHERE a.account_type IN ('asset_receivable', 'liability_payable')
)
SELECT m.root_id, s.member_count,
       CAST(COALESCE(SUM(pl.debit - pl.credit) FILTER (WHERE pl.account_type = 'asset_receivable'), 0) AS DECIMAL(28,2)) AS receivable,
       CAST(COALESCE(SUM(pl.credit - pl.debit) FILTER (WHERE pl.account_type = 'liability_payable'), 0) AS DECIMAL(28,2)) AS payable
FROM m JOIN pl ON pl.partner_id = m.partner_id JOIN sizes s ON s.root_id = m.root_id
GROUP BY m.root_id, s.member_count
