SELECT f.label AS from_status, l.label AS to_status, count(*) AS carts,
       round(avg((l.estado_fecha - f.estado_fecha) / 3600.0), 3) AS avg_hours,
       round(max((l.estado_fecha - f.estado_fecha) / 3600.0), 3) AS max_hours
FROM (
    SELECT id, estado_fecha, label FROM (
        SELECT c.*, p.estado AS label, row_number() OVER (
            PARTITION BY c.id
            ORDER BY c.estado_fecha ASC NULLS FIRST, c.estado_pago ASC NULLS FIRST, c.estado ASC NULLS FIRST,
                     c.fecha_pago ASC NULLS FIRST, c.monto ASC NULLS FIRST, p.estado ASC NULLS FIRST) AS rn
        FROM shop_carrito c LEFT JOIN shop_carrito_estados_pago p ON c.estado_pago = p.id
    ) WHERE rn = 1
) f
JOIN (
    SELECT id, estado_fecha, label FROM (
        SELECT c.*, p.estado AS label, row_number() OVER (
            PARTITION BY c.id
            ORDER BY c.estado_fecha DESC NULLS LAST, c.estado_pago DESC NULLS LAST, c.estado DESC NULLS LAST,
                     c.fecha_pago DESC NULLS LAST, c.monto DESC NULLS LAST, p.estado DESC NULLS LAST) AS rn
        FROM shop_carrito c LEFT JOIN shop_carrito_estados_pago p ON c.estado_pago = p.id
    ) WHERE rn = 1
) l ON f.id = l.id
WHERE f.label IS DISTINCT FROM l.label
GROUP BY 1, 2
