-- The shop's cleaned tables and the wide cart table, as DuckDB common table expressions.
-- Sparse columns are listed explicitly: on the shop tables the 70% rule removes codigo_cupon from
-- carts; entrecalles, telefono_laboral and id_fidelidad from customers; parent_articulo and
-- regalia from products; updated from campaigns; and only columns that the drop lists remove
-- anyway from payment methods.
carts AS (
    SELECT
        id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago,
        monto, monto_DLS, cantidad,
        DATE '1970-01-01' + CAST(floor(fecha_unix / 86400) AS INTEGER) AS fecha,
        DATE '1970-01-01' + CAST(floor(fecha_pago / 86400) AS INTEGER) AS fecha_pago,
        upper(trim(provincia, ' ')) AS provincia,
        upper(trim(courier, ' ')) AS courier,
        CASE WHEN strpos(email, '@') = 0 THEN NULL
             ELSE split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) END AS email
    FROM (
        SELECT DISTINCT id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago,
               monto, monto_DLS, cantidad, fecha_unix, fecha_pago, provincia, courier, email, codigo_cupon
        FROM shop_carrito
    )
),
customers AS (
    SELECT
        id,
        array_to_string(list_transform(string_split(lower(nombre), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS nombre,
        array_to_string(list_transform(string_split(lower(apellido), ' '), lambda w: upper(w[1]) || w[2:]), ' ') AS apellido,
        CASE WHEN strpos(email, '@') = 0 THEN NULL
             ELSE split_part(email, '@', 1) || '@' || lower(split_part(email, '@', 2)) END AS email,
        sexo,
        upper(localidad) AS provincia
    FROM (
        SELECT DISTINCT id, nombre, apellido, email, sexo, localidad, provincia, direccion, numero, cp,
               latitud, longitud, id_pais, id_localidad, no_email, export_hermes, created
        FROM shop_clientes
    )
),
articles AS (
    SELECT id, articulo, precio, stock, activo
    FROM (
        SELECT DISTINCT id, articulo, precio, sku, descripcion, imagen1, URL, opciones, costo_envio,
               id_linea_producto, id_negocio, id_subnegocio, stock, activo
        FROM articulos
    )
),
campaigns AS (SELECT id, campania FROM (SELECT DISTINCT * FROM campanias_gp)),
payment_methods AS (SELECT id, formapago FROM (SELECT DISTINCT * FROM shop_formapago)),
order_statuses AS (SELECT DISTINCT id, estado, orden FROM shop_carrito_estados),
payment_statuses AS (SELECT DISTINCT id, estado, descripcion FROM shop_carrito_estados_pago),
wide AS (
    SELECT
        c.id, c.id_cliente, c.id_campania, c.id_articulo_ppal, c.id_fpago, c.estado, c.estado_pago,
        c.monto, c.monto_DLS, c.cantidad, c.fecha, c.fecha_pago,
        coalesce(c.provincia, k.provincia) AS provincia,
        c.courier,
        coalesce(c.email, k.email) AS email,
        k.id AS id_ShCli, k.nombre, k.apellido, k.sexo,
        g.id AS id_ShCam, g.campania,
        a.id AS id_ShArt, a.articulo, a.precio, a.stock, a.activo,
        f.id AS id_ShFp, f.formapago,
        e.id AS id_ShEst, e.estado AS estado_ShEst, e.orden,
        p.id AS id_ShEstp, p.estado AS estado_ShEstp, p.descripcion
    FROM carts c
    LEFT JOIN customers k ON c.id_cliente = k.id
    LEFT JOIN campaigns g ON c.id_campania = g.id
    LEFT JOIN articles a ON c.id_articulo_ppal = a.id
    LEFT JOIN payment_methods f ON c.id_fpago = f.id
    LEFT JOIN order_statuses e ON c.estado = e.id
    LEFT JOIN payment_statuses p ON c.estado_pago = p.id
),
paid AS (SELECT * FROM wide WHERE estado_ShEstp = 'Pago'),
facts AS (
    SELECT c.id, c.id_cliente, c.id_articulo_ppal, c.monto_DLS, c.cantidad,
           DATE '1970-01-01' + CAST(floor(c.fecha_unix / 86400) AS INTEGER) AS fecha,
           DATE '1970-01-01' + CAST(floor(c.fecha_pago / 86400) AS INTEGER) AS fecha_pago,
           coalesce(upper(trim(c.provincia, ' ')), h.home) AS provincia,
           upper(trim(c.courier, ' ')) AS courier,
           g.campania, f.formapago, e.estado, p.estado AS estado_pago, coalesce(p.estado = 'Pago', false) AS pagado
    FROM (
        SELECT DISTINCT ON (id) * FROM shop_carrito
        ORDER BY id, estado_fecha DESC NULLS LAST, estado_pago DESC NULLS LAST, estado DESC NULLS LAST,
                 fecha_pago DESC NULLS LAST, monto DESC NULLS LAST, id_cliente DESC NULLS LAST,
                 id_articulo_ppal DESC NULLS LAST, id_campania DESC NULLS LAST, id_fpago DESC NULLS LAST,
                 monto_DLS DESC NULLS LAST, cantidad DESC NULLS LAST, fecha_unix DESC NULLS LAST,
                 provincia DESC NULLS LAST, courier DESC NULLS LAST
    ) c
    LEFT JOIN (SELECT id, min(upper(trim(localidad, ' '))) AS home FROM shop_clientes GROUP BY id) h ON c.id_cliente = h.id
    LEFT JOIN (SELECT id, min(campania) AS campania FROM campanias_gp GROUP BY id) g ON c.id_campania = g.id
    LEFT JOIN (SELECT id, min(formapago) AS formapago FROM shop_formapago GROUP BY id) f ON c.id_fpago = f.id
    LEFT JOIN (SELECT id, min(estado) AS estado FROM shop_carrito_estados GROUP BY id) e ON c.estado = e.id
    LEFT JOIN (SELECT id, min(estado) AS estado FROM shop_carrito_estados_pago GROUP BY id) p ON c.estado_pago = p.id
)
