SELECT * EXCLUDE cart_abandon_rate FROM feature_customers_with_cart
