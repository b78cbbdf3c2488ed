SELECT payment_id, batch_id, state AS old_state, 'cancel' AS new_state
FROM payments
WHERE batch_id IN (SELECT batch_id FROM payments WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-01-31' AND batch_id IS NOT NULL)
