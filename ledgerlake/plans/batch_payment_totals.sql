SELECT batch_id,
       COUNT(*) FILTER (WHERE state <> 'cancel') AS payment_count,
       CAST(COALESCE(SUM(amount) FILTER (WHERE state <> 'cancel'), 0) AS DECIMAL(28,2)) AS amount_paid,
       COUNT(*) FILTER (WHERE state = 'cancel') AS cancelled_count
FROM payments WHERE batch_id IS NOT NULL GROUP BY batch_id
