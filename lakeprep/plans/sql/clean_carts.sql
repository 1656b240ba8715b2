SELECT * FROM carts
