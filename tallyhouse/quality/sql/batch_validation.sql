-- uses: landed_values
WITH required(source_name, names) AS (
    VALUES ('payments', ['payment_id', 'amount', 'currency', 'status', 'created_at']),
           ('contacts', ['customer_id', 'email', 'created_at']),
           ('orders', ['order_id', 'total_price', 'created_at']),
           ('web_events', ['session_id', 'event_name', 'event_date'])
), batches AS (
    SELECT run_date, source_name, count(record_id) AS n
    FROM (SELECT source_name, unnest((SELECT list(DISTINCT run_date) FROM landed_records)) AS run_date
          FROM (SELECT DISTINCT source_name FROM landed_records))
    LEFT JOIN landed_records USING (source_name, run_date)
    GROUP BY ALL
), counted AS (
    SELECT run_date, source_name, n, column_name, number, count(record_id) AS present, n - count(kind) AS k
    FROM (SELECT *, unnest(names) AS column_name, generate_subscripts(names, 1) AS number
          FROM batches JOIN required USING (source_name))
    LEFT JOIN landed_values USING (source_name, run_date, column_name)
    GROUP BY run_date, source_name, n, column_name, number
), messages AS (
    SELECT run_date, source_name, string_agg(CASE
               WHEN present = 0 THEN format('Column ''{}'' missing from all {} records. Possible API schema change.',
                                            column_name, n)
               WHEN 20 * k > n THEN format('Column ''{}'' has {:.1f}% null rate ({}/{} records). Threshold: 5%.',
                                           column_name, round_even(1000 * k / n, 0) / 10, k, n)
           END, '; ' ORDER BY number) AS found
    FROM counted
    GROUP BY ALL
)
SELECT run_date, source_name, n AS record_count,
       if(n = 0, 'No records returned — API may be down or auth expired.', found) AS errors
FROM batches LEFT JOIN messages USING (run_date, source_name)
