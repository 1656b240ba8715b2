SELECT id_articulo_ppal, count(*) AS carts_est
FROM shop_carrito
WHERE id_articulo_ppal IS NOT NULL
GROUP BY id_articulo_ppal
HAVING count(*) >= 0.005 * (SELECT count(*) FROM shop_carrito)
