SELECT count(*) AS rows FROM shop_carrito
