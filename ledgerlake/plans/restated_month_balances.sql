WITH lines AS (SELECT DISTINCT ON (line_id) *, date_trunc('month', date)::DATE AS month FROM move_lines),
s AS (
    SELECT l.*,
           (SELECT arg_max(state, write_date) FROM moves m WHERE m.move_id = l.move_id AND m.write_date::DATE <= last_day(l.month) + 30) = 'posted' AS issued,
           (SELECT arg_max(state, write_date) FROM moves m WHERE m.move_id = l.move_id) = 'posted' AS now
    FROM lines l
),
b AS (
    SELECT company_id, account_id, month,
           COALESCE(SUM(debit) FILTER (issued), 0) AS issued_debit, COALESCE(SUM(credit) FILTER (issued), 0) AS issued_credit,
           COALESCE(SUM(debit) FILTER (now), 0) AS current_debit, COALESCE(SUM(credit) FILTER (now), 0) AS current_credit
    FROM s GROUP BY 1, 2, 3
)
SELECT company_id, account_id, month, CAST(issued_debit AS DECIMAL(28,2)) AS issued_debit, CAST(issued_credit AS DECIMAL(28,2)) AS issued_credit,
       CAST(current_debit AS DECIMAL(28,2)) AS current_debit, CAST(current_credit AS DECIMAL(28,2)) AS current_credit,
       CAST((current_debit - current_credit) - (issued_debit - issued_credit) AS DECIMAL(28,2)) AS change
FROM b WHERE issued_debit <> current_debit OR issued_credit <> current_credit
