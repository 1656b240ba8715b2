SELECT 'shop_clientes' AS table_name, d.id, d.rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_rows
FROM (SELECT id, count(*) AS rows FROM customers GROUP BY id HAVING count(*) >= 2) d
LEFT JOIN (SELECT id_cliente, count(*) AS n FROM carts WHERE id_cliente IS NOT NULL GROUP BY id_cliente) c ON d.id = c.id_cliente
UNION ALL
SELECT 'campanias_gp' AS table_name, d.id, d.rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_rows
FROM (SELECT id, count(*) AS rows FROM campaigns GROUP BY id HAVING count(*) >= 2) d
LEFT JOIN (SELECT id_campania, count(*) AS n FROM carts WHERE id_campania IS NOT NULL GROUP BY id_campania) c ON d.id = c.id_campania
UNION ALL
SELECT 'articulos' AS table_name, d.id, d.rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_rows
FROM (SELECT id, count(*) AS rows FROM articles GROUP BY id HAVING count(*) >= 2) d
LEFT JOIN (SELECT id_articulo_ppal, count(*) AS n FROM carts WHERE id_articulo_ppal IS NOT NULL GROUP BY id_articulo_ppal) c ON d.id = c.id_articulo_ppal
UNION ALL
SELECT 'shop_formapago' AS table_name, d.id, d.rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_rows
FROM (SELECT id, count(*) AS rows FROM payment_methods GROUP BY id HAVING count(*) >= 2) d
LEFT JOIN (SELECT id_fpago, count(*) AS n FROM carts WHERE id_fpago IS NOT NULL GROUP BY id_fpago) c ON d.id = c.id_fpago
UNION ALL
SELECT 'shop_carrito_estados' AS table_name, d.id, d.rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_rows
FROM (SELECT id, count(*) AS rows FROM order_statuses GROUP BY id HAVING count(*) >= 2) d
LEFT JOIN (SELECT estado, count(*) AS n FROM carts WHERE estado IS NOT NULL GROUP BY estado) c ON d.id = c.estado
UNION ALL
SELECT 'shop_carrito_estados_pago' AS table_name, d.id, d.rows, CAST(coalesce(c.n, 0) AS BIGINT) AS cart_rows
FROM (SELECT id, count(*) AS rows FROM payment_statuses GROUP BY id HAVING count(*) >= 2) d
LEFT JOIN (SELECT estado_pago, count(*) AS n FROM carts WHERE estado_pago IS NOT NULL GROUP BY estado_pago) c ON d.id = c.estado_pago
