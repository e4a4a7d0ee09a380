-- uses: payment_loads
SELECT * FROM payment_loads
WHERE _loaded_at < TIMESTAMP '2025-06-02'
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY _loaded_at DESC) = 1
    AND status = 'succeeded' AND customer_id IS NOT NULL AND payment_date < DATE '2025-06-01'
