SELECT table_name, column_name, nulls, rows, round(100.0 * nulls / rows, 3) AS null_pct
FROM (
    SELECT 'shop_carrito' AS table_name, column_name, nulls,
           (SELECT count(*) FROM (SELECT DISTINCT id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago,
               monto, monto_DLS, cantidad, fecha_unix, fecha_pago, provincia, courier, email, codigo_cupon FROM shop_carrito)) AS rows
    FROM (UNPIVOT (
        SELECT count(*) - count(fecha_pago) AS fecha_pago, count(*) - count(codigo_cupon) AS codigo_cupon
        FROM (SELECT DISTINCT id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago,
               monto, monto_DLS, cantidad, fecha_unix, fecha_pago, provincia, courier, email, codigo_cupon FROM shop_carrito)
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'shop_clientes', column_name, nulls, (SELECT count(*) FROM shop_clientes)
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(lambda c: c NOT IN ('id', 'nombre', 'apellido', 'email', 'sexo', 'localidad'))) FROM shop_clientes
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'articulos', column_name, nulls, (SELECT count(*) FROM articulos)
    FROM (UNPIVOT (SELECT count(*) - count(COLUMNS(lambda c: c <> 'id')) FROM articulos) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'campanias_gp', column_name, nulls, (SELECT count(*) FROM (SELECT DISTINCT * FROM campanias_gp))
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(lambda c: c NOT IN ('id', 'campania'))) FROM (SELECT DISTINCT * FROM campanias_gp)
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'shop_formapago', column_name, nulls, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_formapago))
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(lambda c: c NOT IN ('id', 'formapago'))) FROM (SELECT DISTINCT * FROM shop_formapago)
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'shop_carrito_estados', column_name, nulls, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_carrito_estados))
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(lambda c: c NOT IN ('id', 'estado'))) FROM (SELECT DISTINCT * FROM shop_carrito_estados)
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
    UNION ALL
    SELECT 'shop_carrito_estados_pago', column_name, nulls, (SELECT count(*) FROM (SELECT DISTINCT * FROM shop_carrito_estados_pago))
    FROM (UNPIVOT (
        SELECT count(*) - count(COLUMNS(lambda c: c NOT IN ('id', 'estado'))) FROM (SELECT DISTINCT * FROM shop_carrito_estados_pago)
    ) ON COLUMNS(*) INTO NAME column_name VALUE nulls)
)
WHERE rows > 0 AND 100 * nulls >= 70 * rows
