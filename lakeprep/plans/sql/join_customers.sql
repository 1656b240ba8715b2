SELECT c.id, c.id_cliente, c.id_campania, c.id_articulo_ppal, c.id_fpago, c.estado, c.estado_pago,
       c.monto, c.monto_DLS, c.cantidad, c.fecha, c.fecha_pago, coalesce(c.provincia, k.provincia) AS provincia,
       c.courier, coalesce(c.email, k.email) AS email, k.id AS id_ShCli, k.nombre, k.apellido, k.sexo
FROM carts c LEFT JOIN customers k ON c.id_cliente = k.id
