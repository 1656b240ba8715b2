SELECT coalesce(p.id, s.id_articulo) AS id_articulo, articulo, coalesce(carritos, 0) AS carritos, coalesce(unidades, 0) AS unidades,
       coalesce(round(usd, 3), 0) AS usd, stock, coalesce(recent, 0) AS unidades_90d,
       CASE WHEN recent > 0 THEN 90.0::DOUBLE * stock / recent END AS dias_stock
FROM (SELECT id, min(articulo) AS articulo, min(stock) AS stock FROM articulos GROUP BY id) p
FULL JOIN (
    SELECT id_articulo, count(DISTINCT id_carrito) AS carritos, sum(i.cantidad) AS unidades, sum(CAST(importe_DLS AS DECIMAL(28, 6))) AS usd,
           sum(i.cantidad) FILTER (WHERE fecha > (SELECT max(fecha) FROM facts WHERE pagado) - 90) AS recent
    FROM (SELECT DISTINCT * FROM shop_carrito_items) i JOIN facts ON id_carrito = facts.id AND pagado
    WHERE id_articulo IS NOT NULL GROUP BY 1
) s ON p.id = s.id_articulo
