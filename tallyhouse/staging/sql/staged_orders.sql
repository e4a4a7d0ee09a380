SELECT * REPLACE (upper(currency) AS currency, lower(order_status) AS order_status),
       make_timestamp(epoch_us(created_at))::DATE AS order_date
FROM shop_orders_raw
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY _loaded_at DESC) = 1
