-- uses: dated_revenue, stage_contacts
SELECT payment_month AS revenue_month, currency,
       CASE WHEN grouping(acquisition_channel) = 0 THEN if(grouping(country) = 0, 'detail', 'channel')
            ELSE if(grouping(country) = 0, 'country', 'total') END AS breakdown,
       acquisition_channel, country, count(*) AS payment_count, sum(net)::DECIMAL(28, 2) AS net_revenue
FROM dated_revenue LEFT JOIN stage_contacts USING (customer_id)
GROUP BY payment_month, currency, CUBE (acquisition_channel, country)
