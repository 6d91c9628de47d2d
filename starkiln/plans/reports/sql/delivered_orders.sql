SELECT * FROM ${latest_orders} WHERE lower(trim(order_status, ' ')) = 'delivered'
