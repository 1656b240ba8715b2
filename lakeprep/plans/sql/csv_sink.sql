SELECT NULLIF(trim(CAST(id AS VARCHAR)), '') AS id,
       NULLIF(trim(CAST(id_cliente AS VARCHAR)), '') AS id_cliente,
       NULLIF(trim(CAST(id_campania AS VARCHAR)), '') AS id_campania,
       NULLIF(trim(CAST(id_articulo_ppal AS VARCHAR)), '') AS id_articulo_ppal,
       NULLIF(trim(CAST(id_fpago AS VARCHAR)), '') AS id_fpago,
       NULLIF(trim(CAST(estado AS VARCHAR)), '') AS estado,
       NULLIF(trim(CAST(estado_pago AS VARCHAR)), '') AS estado_pago,
       NULLIF(trim(CAST(monto AS VARCHAR)), '') AS monto,
       NULLIF(trim(CAST(monto_DLS AS VARCHAR)), '') AS monto_DLS,
       NULLIF(trim(CAST(cantidad AS VARCHAR)), '') AS cantidad,
       NULLIF(trim(CAST(fecha_unix AS VARCHAR)), '') AS fecha_unix,
       NULLIF(trim(CAST(fecha_pago AS VARCHAR)), '') AS fecha_pago,
       NULLIF(trim(CAST(estado_fecha AS VARCHAR)), '') AS estado_fecha,
       NULLIF(trim(CAST(fecha AS VARCHAR)), '') AS fecha,
       NULLIF(trim(CAST(fecha_entrega AS VARCHAR)), '') AS fecha_entrega,
       NULLIF(trim(CAST(provincia AS VARCHAR)), '') AS provincia,
       NULLIF(trim(CAST(localidad AS VARCHAR)), '') AS localidad,
       NULLIF(trim(CAST(courier AS VARCHAR)), '') AS courier,
       NULLIF(trim(CAST(email AS VARCHAR)), '') AS email,
       NULLIF(trim(CAST(campania AS VARCHAR)), '') AS campania,
       NULLIF(trim(CAST(codigo_cupon AS VARCHAR)), '') AS codigo_cupon,
       NULLIF(trim(CAST(tarjeta_numero AS VARCHAR)), '') AS tarjeta_numero,
       NULLIF(trim(CAST(tarjeta_titular AS VARCHAR)), '') AS tarjeta_titular,
       NULLIF(trim(CAST(tarjeta_vencimiento AS VARCHAR)), '') AS tarjeta_vencimiento,
       NULLIF(trim(CAST(telefono AS VARCHAR)), '') AS telefono,
       NULLIF(trim(CAST(direccion AS VARCHAR)), '') AS direccion,
       NULLIF(trim(CAST(cp AS VARCHAR)), '') AS cp,
       NULLIF(trim(CAST(nro_guia AS VARCHAR)), '') AS nro_guia,
       NULLIF(trim(CAST(comentarios AS VARCHAR)), '') AS comentarios,
       NULLIF(trim(CAST(export_bi AS VARCHAR)), '') AS export_bi,
       NULLIF(trim(CAST(sms_enviado AS VARCHAR)), '') AS sms_enviado
FROM shop_carrito
