SELECT c.codigo_cupon IS NOT NULL AS with_coupon, count(*) AS carts,
       count(*) FILTER (WHERE p.estado = 'Pago') AS paid,
       round(100.0 * count(*) FILTER (WHERE p.estado = 'Pago') / count(*), 3) AS paid_pct,
       round(avg(CAST(c.monto_DLS AS DECIMAL(28, 6))) FILTER (WHERE p.estado = 'Pago'), 3) AS avg_paid_usd
FROM (SELECT DISTINCT ON (id) * FROM shop_carrito
      ORDER BY id, estado_fecha DESC NULLS LAST, estado_pago DESC NULLS LAST, estado DESC NULLS LAST,
               fecha_pago DESC NULLS LAST, codigo_cupon DESC NULLS LAST, monto_DLS DESC NULLS LAST) c
LEFT JOIN shop_carrito_estados_pago p ON c.estado_pago = p.id
GROUP BY 1
