SELECT estado_pago, count(*) AS count FROM shop_carrito GROUP BY estado_pago
