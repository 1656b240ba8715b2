SELECT row_number() OVER (ORDER BY cantidad DESC NULLS LAST, id ASC NULLS LAST) AS rank, id, cantidad
FROM shop_carrito ORDER BY cantidad DESC NULLS LAST, id ASC NULLS LAST LIMIT 10
