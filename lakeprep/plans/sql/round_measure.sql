SELECT id, CAST(round(CAST(monto_DLS AS DECIMAL(28, 6)), 3) AS DOUBLE) AS monto_DLS FROM shop_carrito
