WITH docs AS (SELECT DISTINCT move_id, company_id FROM moves),
lines AS (SELECT DISTINCT line_id, move_id FROM move_lines),
rows AS (
    SELECT 'purchase_register' AS report, company_id FROM {purchase_register}
    UNION ALL SELECT 'sales_register', company_id FROM {sales_register}
    UNION ALL SELECT 'costs_by_invoice', d.company_id FROM {costs_by_invoice} c JOIN lines USING (line_id) JOIN docs d USING (move_id)
    UNION ALL SELECT 'project_statement', company_id FROM projects
)
SELECT n.report, c.company_id, (SELECT count(*) FROM rows r WHERE r.report = n.report AND r.company_id = c.company_id) AS row_count
FROM (VALUES ('purchase_register'), ('sales_register'), ('costs_by_invoice'), ('project_statement')) n(report), (SELECT DISTINCT company_id FROM journals) c
