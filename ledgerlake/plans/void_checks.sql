WITH RECURSIVE j AS (
    SELECT journal_id, next_check_number AS stored,
           CASE WHEN regexp_full_match(next_check_number, '[0-9]+') THEN CAST(next_check_number AS HUGEINT) END AS n,
           length(next_check_number) AS w
    FROM journals
),
c AS (
    SELECT payment_id, journal_id, check_number,
           CASE WHEN regexp_full_match(check_number, '[0-9]+') THEN CAST(check_number AS HUGEINT) END AS num
    FROM payments WHERE check_number IS NOT NULL
),
o AS (
    SELECT c.*, row_number() OVER (PARTITION BY c.journal_id ORDER BY c.num DESC NULLS LAST, c.payment_id) AS pos
    FROM c
),
walk(journal_id, pos, counter, voided) AS (
    SELECT j.journal_id, CAST(0 AS BIGINT), j.n, false FROM j
    UNION ALL
    SELECT w.journal_id, o.pos,
           CASE WHEN o.num = w.counter - 1 THEN o.num ELSE w.counter END,
           COALESCE(o.num = w.counter - 1, false)
    FROM walk w JOIN o ON o.journal_id = w.journal_id AND o.pos = w.pos + 1
)
SELECT o.payment_id, o.journal_id, o.check_number,
       CASE WHEN w.voided THEN 'voided' ELSE 'rejected' END AS result,
       CASE WHEN j.n IS NULL THEN j.stored ELSE lpad(CAST(w.counter AS VARCHAR), CAST(j.w AS INTEGER), '0') END AS new_next
FROM o
LEFT JOIN walk w ON w.journal_id = o.journal_id AND w.pos = o.pos
LEFT JOIN j ON j.journal_id = o.journal_id
