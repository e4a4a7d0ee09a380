-- uses: dated_revenue, stage_contacts
SELECT acquisition_channel, sum(net)::DECIMAL(28, 2) AS net_revenue,
       row_number() OVER (ORDER BY sum(net) DESC, acquisition_channel)::INTEGER AS channel_rank
FROM dated_revenue JOIN stage_contacts USING (customer_id)
WHERE payment_date >= DATE '2025-05-31'
GROUP BY acquisition_channel
