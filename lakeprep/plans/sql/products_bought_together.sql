SELECT a.id_articulo, b.id_articulo AS id_articulo_junto, count(*) AS carritos,
       count(*) / any_value(t.n)::DOUBLE AS soporte, count(*) / any_value(s.n)::DOUBLE AS confianza,
       count(*) * any_value(t.n)::DOUBLE / (any_value(s.n)::DOUBLE * any_value(r.n)) AS lift
FROM (SELECT DISTINCT id_carrito, id_articulo FROM shop_carrito_items JOIN facts ON id_carrito = facts.id AND pagado WHERE id_articulo IS NOT NULL) a
JOIN (SELECT DISTINCT id_carrito, id_articulo FROM shop_carrito_items WHERE id_articulo IS NOT NULL) b
  ON a.id_carrito = b.id_carrito AND a.id_articulo <> b.id_articulo
JOIN (SELECT i.id_articulo, count(DISTINCT id_carrito) AS n FROM shop_carrito_items i JOIN facts ON id_carrito = facts.id AND pagado GROUP BY 1) s ON s.id_articulo = a.id_articulo
JOIN (SELECT i.id_articulo, count(DISTINCT id_carrito) AS n FROM shop_carrito_items i JOIN facts ON id_carrito = facts.id AND pagado GROUP BY 1) r ON r.id_articulo = b.id_articulo
CROSS JOIN (SELECT count(DISTINCT id_carrito) AS n FROM shop_carrito_items i JOIN facts ON id_carrito = facts.id AND pagado WHERE i.id_articulo IS NOT NULL) t
GROUP BY 1, 2
