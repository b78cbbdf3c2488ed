WITH RECURSIVE roots AS (
    SELECT partner_id FROM partners r
    WHERE parent_id IS NULL AND EXISTS (SELECT 1 FROM partners c WHERE c.parent_id = r.partner_id)
),
t(root_id, partner_id, depth) AS (
    SELECT partner_id, partner_id, 0 FROM roots
    UNION
    SELECT t.root_id, p.partner_id, t.depth + 1
    FROM t JOIN partners p ON p.parent_id = t.partner_id
    WHERE t.depth < 1000
),
m AS (SELECT root_id, partner_id, min(depth) AS depth FROM t GROUP BY 1, 2)
SELECT root_id, partner_id, CAST(depth AS INTEGER) AS depth FROM m
