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
c AS (
    SELECT l.line_id, l.move_id,
           COALESCE(a.account_type = 'asset_cash' AND d.state = 'posted', false) AS by_account,
           COALESCE(lower(d.bank_ref) LIKE '%00%', false) AS by_ref
    FROM lines l JOIN docs d ON d.move_id = l.move_id
    LEFT JOIN accounts a ON a.account_id = l.account_id
)
SELECT line_id, move_id,
       CASE WHEN by_account AND by_ref THEN 'both' WHEN by_account THEN 'account' ELSE 'bank_ref' END AS matched_by
FROM c WHERE by_account OR by_ref
