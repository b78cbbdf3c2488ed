SELECT p.project_id,
       CAST(COALESCE(SUM(y.amount) FILTER (WHERE y.direction = 'inbound' AND y.is_advance), 0) AS DECIMAL(28,2)) AS customer_advances,
       CAST(COALESCE(SUM(y.amount) FILTER (WHERE y.direction = 'outbound' AND y.is_advance), 0) AS DECIMAL(28,2)) AS supplier_advances,
       CAST(COALESCE(SUM(y.amount) FILTER (WHERE y.direction = 'outbound'), 0) AS DECIMAL(28,2)) AS paid_out
FROM projects p
LEFT JOIN payments y ON y.project_id = p.project_id AND y.company_id = p.company_id AND y.state = 'posted'
GROUP BY p.project_id
