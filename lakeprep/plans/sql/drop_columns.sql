SELECT id, id_cliente, id_campania, id_articulo_ppal, id_fpago, estado, estado_pago, monto, monto_DLS,
       cantidad, fecha_unix, fecha_pago, provincia, courier, email, codigo_cupon
FROM shop_carrito
