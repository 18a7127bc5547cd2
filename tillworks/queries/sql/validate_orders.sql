SELECT seq, order_id, reject_reason FROM judged_orders
