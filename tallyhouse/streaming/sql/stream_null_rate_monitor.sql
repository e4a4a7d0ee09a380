WITH cells AS (
    SELECT _partition_date AS run_date,
           unnest(['payment_id', 'amount', 'currency', 'status', 'created_at']) AS column_name,
           unnest([payment_id IS NULL, amount IS NULL, currency IS NULL, status IS NULL, created_at IS NULL]) AS is_null
    FROM payments_raw
)
SELECT run_date, column_name, count(*) AS total_rows, count(*) FILTER (is_null) AS null_rows,
       null_rows / total_rows AS null_rate, 20 * null_rows > total_rows AS alert
FROM cells
GROUP BY run_date, column_name
