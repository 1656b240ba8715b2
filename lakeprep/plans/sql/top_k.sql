SELECT id, monto FROM shop_carrito ORDER BY monto DESC NULLS LAST, id ASC NULLS LAST LIMIT 10
