SELECT 'customers' AS dimension, count(*) FILTER (WHERE id_cliente IS NULL) AS null_keys,
       count(*) FILTER (WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS orphan_keys,
       count(DISTINCT id_cliente) FILTER (WHERE id_cliente IS NOT NULL AND id_cliente NOT IN (SELECT id FROM customers WHERE id IS NOT NULL)) AS orphan_values
FROM carts
UNION ALL
SELECT 'campaigns' AS dimension, count(*) FILTER (WHERE id_campania IS NULL) AS null_keys,
       count(*) FILTER (WHERE id_campania IS NOT NULL AND id_campania NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)) AS orphan_keys,
       count(DISTINCT id_campania) FILTER (WHERE id_campania IS NOT NULL AND id_campania NOT IN (SELECT id FROM campaigns WHERE id IS NOT NULL)) AS orphan_values
FROM carts
UNION ALL
SELECT 'products' AS dimension, count(*) FILTER (WHERE id_articulo_ppal IS NULL) AS null_keys,
       count(*) FILTER (WHERE id_articulo_ppal IS NOT NULL AND id_articulo_ppal NOT IN (SELECT id FROM articles WHERE id IS NOT NULL)) AS orphan_keys,
       count(DISTINCT id_articulo_ppal) FILTER (WHERE id_articulo_ppal IS NOT NULL AND id_articulo_ppal NOT IN (SELECT id FROM articles WHERE id IS NOT NULL)) AS orphan_values
FROM carts
UNION ALL
SELECT 'payment_methods' AS dimension, count(*) FILTER (WHERE id_fpago IS NULL) AS null_keys,
       count(*) FILTER (WHERE id_fpago IS NOT NULL AND id_fpago NOT IN (SELECT id FROM payment_methods WHERE id IS NOT NULL)) AS orphan_keys,
       count(DISTINCT id_fpago) FILTER (WHERE id_fpago IS NOT NULL AND id_fpago NOT IN (SELECT id FROM payment_methods WHERE id IS NOT NULL)) AS orphan_values
FROM carts
UNION ALL
SELECT 'order_statuses' AS dimension, count(*) FILTER (WHERE estado IS NULL) AS null_keys,
       count(*) FILTER (WHERE estado IS NOT NULL AND estado NOT IN (SELECT id FROM order_statuses WHERE id IS NOT NULL)) AS orphan_keys,
       count(DISTINCT estado) FILTER (WHERE estado IS NOT NULL AND estado NOT IN (SELECT id FROM order_statuses WHERE id IS NOT NULL)) AS orphan_values
FROM carts
UNION ALL
SELECT 'payment_statuses' AS dimension, count(*) FILTER (WHERE estado_pago IS NULL) AS null_keys,
       count(*) FILTER (WHERE estado_pago IS NOT NULL AND estado_pago NOT IN (SELECT id FROM payment_statuses WHERE id IS NOT NULL)) AS orphan_keys,
       count(DISTINCT estado_pago) FILTER (WHERE estado_pago IS NOT NULL AND estado_pago NOT IN (SELECT id FROM payment_statuses WHERE id IS NOT NULL)) AS orphan_values
FROM carts
