SELECT fecha_unix, fecha_pago, estado_fecha, fecha, fecha_entrega FROM shop_carrito
