SELECT id,
       DATE '1970-01-01' + CAST(floor(fecha_unix / 86400) AS INTEGER) AS fecha_unix,
       DATE '1970-01-01' + CAST(floor(fecha_pago / 86400) AS INTEGER) AS fecha_pago,
       DATE '1970-01-01' + CAST(floor(estado_fecha / 86400) AS INTEGER) AS estado_fecha,
       DATE '1970-01-01' + CAST(floor(fecha_entrega / 86400) AS INTEGER) AS fecha_entrega
FROM shop_carrito
