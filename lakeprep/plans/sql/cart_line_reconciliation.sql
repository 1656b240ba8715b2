SELECT * FROM (
    SELECT coalesce(f.id, l.id_carrito) AS id_carrito,
           CASE WHEN f.id IS NULL THEN 'sin carrito' WHEN l.id_carrito IS NULL THEN 'sin lineas'
                WHEN round(CAST(f.monto_DLS AS DECIMAL(28, 6)), 4) <> round(l.usd, 4) THEN 'importe'
                WHEN f.cantidad <> l.units THEN 'unidades' END AS hallazgo,
           f.monto_DLS AS usd_carrito, l.usd AS usd_lineas, f.cantidad AS unidades_carrito, l.units AS unidades_lineas
    FROM facts f
    FULL JOIN (
        SELECT id_carrito, CASE WHEN count(*) = count(importe_DLS) THEN sum(CAST(importe_DLS AS DECIMAL(28, 6))) END AS usd, sum(cantidad) AS units
        FROM (SELECT DISTINCT * FROM shop_carrito_items) GROUP BY 1
    ) l ON f.id = l.id_carrito
) WHERE hallazgo IS NOT NULL
