-- uses: measured_payments, stage_contacts
SELECT acquisition_channel,
       row_number() OVER (PARTITION BY acquisition_channel ORDER BY sum(net) DESC, customer_id)::INTEGER
           AS customer_rank,
       customer_id, sum(net)::DECIMAL(28, 2) AS lifetime_value,
       sum(net)::DOUBLE / nullif(sum(sum(net)) OVER (PARTITION BY acquisition_channel), 0) AS revenue_share
FROM measured_payments JOIN stage_contacts USING (customer_id)
WHERE status = 'succeeded'
GROUP BY acquisition_channel, customer_id
QUALIFY customer_rank <= 10
