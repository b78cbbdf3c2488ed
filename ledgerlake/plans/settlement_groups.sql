WITH RECURSIVE links AS (
    SELECT debit_line_id AS a, credit_line_id AS b FROM reconciliations
    UNION SELECT credit_line_id, debit_line_id FROM reconciliations
),
reached AS (
    SELECT a AS line_id, a AS other FROM links
    UNION
    SELECT r.line_id, l.b FROM reached r JOIN links l ON l.a = r.other
),
grouped AS (SELECT line_id, min(other) AS group_id FROM reached GROUP BY line_id),
lines AS (SELECT DISTINCT ON (line_id) line_id, debit - credit AS balance FROM move_lines),
sums AS (
    SELECT group_id, count(*) AS line_count, CAST(COALESCE(SUM(balance), 0) AS DECIMAL(28,2)) AS balance
    FROM grouped LEFT JOIN lines USING (line_id) GROUP BY group_id
)
SELECT line_id, group_id, line_count, balance, balance = 0 AS is_settled FROM grouped JOIN sums USING (group_id)
