-- uses: payment_loads
WITH loads AS (SELECT *, _partition_date > DATE '2025-05-31' AS changed FROM payment_loads)
SELECT payment_id, payment_date, status, amount::DECIMAL(20, 4) AS amount,
       CASE WHEN changed THEN currency END AS currency, CASE WHEN changed THEN net_revenue END AS net_revenue,
       _partition_date
FROM loads
QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY changed DESC, _loaded_at DESC) = 1
